SELECT "user".id AS user_id, full_text AS post_text, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
  "user".screen_name, "user".description AS user_description, "user".location AS user_location,
  "user".friends_count AS following_count, "user".followers_count AS follower_count,
  "user".statuses_count AS user_post_count, id
FROM raw_posts
