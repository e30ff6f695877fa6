WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
), runs AS (
  SELECT (DATE '2023-07-01' + to_months(n::INT))::DATE AS run_date FROM range(12) AS months(n)
), landed AS (
  SELECT upper(tag) AS hashtag, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date
  FROM tagged JOIN runs ON CAST(created_at AT TIME ZONE 'UTC' AS DATE) >= run_date
  WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma') AND lang = 'pt'
  QUALIFY row_number() OVER (PARTITION BY run_date, tag ORDER BY created_at DESC) <= 10000
)
SELECT hashtag, year(created_date)::INT AS post_year, month(created_date)::INT AS post_month,
  count(*) AS row_count
FROM landed
GROUP BY ALL
