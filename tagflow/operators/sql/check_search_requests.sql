WITH trimmed AS (
  SELECT request_id, regexp_replace(lower(trim(keyword, ' ')), '^#', '') AS word, trim(lower_bound, ' ') AS bound
  FROM search_requests
), requests AS (
  SELECT request_id, bound,
    CASE WHEN regexp_full_match(word, '[\pL\pM\pN_]+') THEN word END AS keyword,
    CASE WHEN regexp_full_match(bound, '\d{4}-\d\d-\d\d') THEN try_cast(bound AS DATE) END AS since_date,
    CASE WHEN regexp_full_match(bound, '\d+') THEN try_cast(bound AS BIGINT) END AS since_id
  FROM trimmed
)
SELECT request_id, '#' || keyword AS search_term, upper(keyword) AS hashtag, since_date, since_id,
  CASE
    WHEN keyword IS NULL THEN 'bad_keyword'
    WHEN bound IS NOT NULL AND since_date IS NULL AND since_id IS NULL THEN 'bad_bound'
    ELSE 'ok'
  END AS verdict
FROM requests
