SELECT nullif(hashtag, '') AS hashtag, count(*) AS row_count, count(DISTINCT user_id) AS author_count,
  count(DISTINCT date_trunc('month', created_date)) AS month_count,
  min(created_date) AS first_date, max(created_date) AS last_date
FROM landing_posts
GROUP BY ALL
