WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
)
SELECT upper(tag) AS hashtag, year(created_at AT TIME ZONE 'UTC')::INT AS post_year,
  month(created_at AT TIME ZONE 'UTC')::INT AS post_month,
  count(*) AS post_count, count(DISTINCT "user".id) AS author_count
FROM tagged
WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma') AND lang = 'pt' AND created_at IS NOT NULL
GROUP BY ALL
