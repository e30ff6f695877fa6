WITH counts AS (
  SELECT hashtag, created_date, count(*) AS n FROM landing_posts WHERE created_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE AS created_date
  FROM counts
), series AS (
  SELECT hashtag, created_date, coalesce(n, 0) AS row_count
  FROM (SELECT DISTINCT hashtag, days.created_date FROM counts, days)
  LEFT JOIN counts USING (hashtag, created_date)
)
SELECT *, avg(row_count) OVER (PARTITION BY hashtag ORDER BY created_date ROWS 6 PRECEDING) AS mean_7d,
  (sum(row_count) OVER (PARTITION BY hashtag ORDER BY created_date))::BIGINT AS running_total
FROM series
