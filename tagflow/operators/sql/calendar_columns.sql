SELECT hashtag, created_date, year(created_date)::INT AS post_year, month(created_date)::INT AS post_month,
  day(created_date)::INT AS post_day
FROM landing_posts
