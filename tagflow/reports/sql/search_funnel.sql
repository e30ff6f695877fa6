WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), flagged AS (
  SELECT tag, lang, created_at,
    (lang = 'pt' AND created_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00') IS TRUE AS is_match,
    row_number() OVER (PARTITION BY tag, is_match ORDER BY created_at DESC) <= 10000 AS is_newest
  FROM tagged
)
SELECT upper(keyword) AS hashtag, count(tag) AS tagged_rows, count(*) FILTER (lang = 'pt') AS language_rows,
  count(*) FILTER (is_match) AS matched_rows, count(*) FILTER (is_match AND is_newest) AS kept_rows,
  count(*) FILTER (is_match AND NOT is_newest) AS cut_rows,
  min(created_at) FILTER (is_match AND is_newest) AS oldest_kept_at
FROM unnest(['covid19', 'pneumonia', 'gripe', 'sinusite', 'asma']) AS watch_list(keyword)
LEFT JOIN flagged ON tag = keyword
GROUP BY ALL
