WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
)
SELECT id, fetched_at, 'SAÚDE' AS hashtag FROM tagged WHERE tag = 'saúde'
