WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, * FROM landing_posts
), links AS (
  SELECT *, unnest(regexp_extract_all(post_text, '(?i:https?)://([A-Za-z0-9.-]+…?)', 1)) AS written FROM texts
)
SELECT hashtag, regexp_replace(rtrim(lower(written), '.'), '^www\.', '') AS host,
  count(DISTINCT row_no) AS row_count, count(DISTINCT user_id) AS author_count
FROM links
WHERE NOT ends_with(written, '…') AND host <> ''
GROUP BY ALL
