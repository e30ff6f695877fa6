WITH trimmed AS (
  SELECT request_id, regexp_replace(lower(trim(keyword, ' ')), '^#', '') AS word, trim(lower_bound, ' ') AS bound
  FROM search_requests
), requests AS (
  SELECT request_id, bound,
    CASE WHEN regexp_full_match(word, '[\pL\pM\pN_]+') THEN word END AS keyword,
    CASE WHEN regexp_full_match(bound, '\d{4}-\d\d-\d\d') THEN try_cast(bound AS DATE) END AS since_date,
    CASE WHEN regexp_full_match(bound, '\d+') THEN try_cast(bound AS BIGINT) END AS since_id
  FROM trimmed
), valid AS (
  SELECT * FROM requests
  WHERE keyword IS NOT NULL AND (bound IS NULL OR since_date IS NOT NULL OR since_id IS NOT NULL)
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), landed AS (
  SELECT request_id, id
  FROM valid JOIN tagged ON tag = keyword
  WHERE lang = 'pt' AND (bound IS NULL OR id > since_id OR CAST(created_at AT TIME ZONE 'UTC' AS DATE) >= since_date)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, id DESC) <= 10000
)
SELECT request_id, upper(keyword) AS hashtag, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM valid LEFT JOIN landed USING (request_id)
GROUP BY ALL
