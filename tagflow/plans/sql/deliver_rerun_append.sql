SELECT nullif(hashtag, '') AS hashtag, year(created_date)::INT AS post_year, month(created_date)::INT AS post_month,
  sum(1 + (run_date < DATE '2024-03-01')::INT + (run_date < DATE '2023-11-01')::INT)::BIGINT AS row_count
FROM landing_posts
GROUP BY ALL
