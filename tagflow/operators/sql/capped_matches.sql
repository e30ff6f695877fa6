WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
)
SELECT upper(tag) AS hashtag, id, created_at, fetched_at
FROM tagged
WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma')
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY created_at DESC NULLS LAST, id DESC, fetched_at DESC) <= 10000
