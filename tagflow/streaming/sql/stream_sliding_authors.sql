WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), members AS (
  SELECT tag, "user".id AS user_id, (floor(epoch(created_at) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS opens
  FROM tagged
  WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma')
    AND lang = 'pt' AND created_at IS NOT NULL AND "user".id IS NOT NULL
)
SELECT upper(tag) AS hashtag, to_timestamp(opens) AS window_start, to_timestamp(opens + 86400) AS window_end,
  count(DISTINCT user_id) AS author_count
FROM members
GROUP BY ALL
