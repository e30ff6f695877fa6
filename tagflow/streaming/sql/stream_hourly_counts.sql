WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), matches AS (
  SELECT *, epoch_us(fetched_at) - epoch_us(created_at) > 86400000000 AS is_late
  FROM tagged
  WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma') AND lang = 'pt' AND created_at IS NOT NULL
)
SELECT upper(tag) AS hashtag, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
  count(*) FILTER (NOT is_late) AS on_time_rows, count(*) FILTER (is_late) AS late_rows
FROM matches
GROUP BY ALL
