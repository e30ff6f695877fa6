WITH counts AS (
  SELECT hashtag, created_date, count(DISTINCT user_id) AS n FROM landing_posts WHERE created_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE AS created_date
  FROM counts
), series AS (
  SELECT hashtag, created_date, coalesce(n, 0) AS authors
  FROM (SELECT DISTINCT hashtag, days.created_date FROM counts, days)
  LEFT JOIN counts USING (hashtag, created_date)
), high AS (
  SELECT * FROM series
  WINDOW earlier AS (PARTITION BY hashtag ORDER BY created_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
  QUALIFY count(*) OVER earlier = 28 AND authors >= 3 AND authors * 14 > sum(authors) OVER earlier
), runs AS (
  SELECT *, created_date - (row_number() OVER (PARTITION BY hashtag ORDER BY created_date))::INT AS run
  FROM high
)
SELECT hashtag, min(created_date) AS start_date, max(created_date) AS end_date, count(*)::INT AS day_count,
  sum(authors)::BIGINT AS author_days, max(authors) AS peak_authors,
  first(created_date ORDER BY authors DESC, created_date) AS peak_date
FROM runs
GROUP BY hashtag, run
