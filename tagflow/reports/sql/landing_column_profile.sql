WITH as_text AS (
  SELECT run_date, COLUMNS(* EXCLUDE (hashtag, run_date))::VARCHAR FROM landing_posts
)
SELECT run_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
  count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
  count(*) FILTER (regexp_matches(column_name, '_(id|count)$') AND starts_with(cell, '-')) AS negative_count,
  count(DISTINCT cell) AS distinct_count
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date))))
GROUP BY ALL
