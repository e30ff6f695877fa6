WITH days AS (
  SELECT hashtag, created_date, count(*) AS n FROM landing_posts WHERE created_date IS NOT NULL GROUP BY ALL
)
SELECT nullif(hashtag, '') AS hashtag, year(created_date)::INT AS post_year, month(created_date)::INT AS post_month,
  sum(n)::BIGINT AS row_count, first(day(created_date) ORDER BY n DESC, created_date)::INT AS busiest_day,
  max(n) AS busiest_day_rows
FROM days
GROUP BY ALL
