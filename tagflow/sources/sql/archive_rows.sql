SELECT id, created_at, lang, full_text, "user".id AS user_id,
  "user".screen_name, "user".description AS user_description, "user".location AS user_location,
  "user".friends_count AS following_count, "user".followers_count AS follower_count,
  "user".statuses_count AS user_post_count, fetched_at
FROM raw_posts
