WITH delivered AS (
  SELECT *, year(created_date)::INT AS post_year, month(created_date)::INT AS post_month,
    day(created_date)::INT AS post_day
  FROM landing_posts
)
SELECT
  CASE grouping(hashtag, post_year, post_month, post_day)
    WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 7 THEN 'hashtag' ELSE 'all'
  END AS grain,
  hashtag, post_year, post_month, post_day, count(*) AS row_count, count(DISTINCT user_id) AS author_count
FROM delivered
GROUP BY ROLLUP (hashtag, post_year, post_month, post_day)
HAVING count(*) > 0
