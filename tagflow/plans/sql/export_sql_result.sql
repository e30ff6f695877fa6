SELECT user_id, screen_name, follower_count, month(created_date)::INT AS post_month,
  day(created_date)::INT AS post_day, post_text
FROM landing_posts
WHERE hashtag = 'GRIPE' AND year(created_date) = 2024 AND follower_count >= 1000
