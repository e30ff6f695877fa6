WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), landed AS (
  SELECT *
  FROM tagged
  WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma')
    AND lang = 'pt' AND created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY created_at DESC, id DESC, fetched_at DESC) <= 10000
)
SELECT upper(tag) AS hashtag, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
  count(*) AS row_count, count(DISTINCT "user".id) AS author_count
FROM landed
GROUP BY ALL
