WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), first_rows AS (
  SELECT keyword, id
  FROM unnest(['covid19', 'pneumonia', 'gripe', 'sinusite', 'asma']) AS watch_list(keyword)
  LEFT JOIN tagged ON tag = keyword AND lang = 'pt' AND fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY created_at DESC NULLS LAST, id DESC) <= 10000
), second_rows AS (
  SELECT keyword, since_id, id
  FROM (SELECT keyword, max(id) AS since_id FROM first_rows GROUP BY ALL)
  LEFT JOIN tagged ON tag = keyword AND lang = 'pt' AND (since_id IS NULL OR id > since_id)
  QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY created_at DESC NULLS LAST, id DESC) <= 10000
)
SELECT run_no, upper(keyword) AS hashtag, since_id, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (SELECT 1 AS run_no, * FROM first_rows UNION ALL BY NAME SELECT 2 AS run_no, * FROM second_rows)
GROUP BY ALL
