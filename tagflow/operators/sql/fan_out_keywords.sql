WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
)
SELECT id, tag AS keyword, upper(tag) AS hashtag, "user".id AS user_id,
  CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date
FROM tagged
WHERE lang = 'pt' AND tag IN (SELECT regexp_replace(lower(trim(keyword, ' ')), '^#', '') FROM search_requests)
