SELECT "user".id AS user_id,
  "user".screen_name, "user".description AS user_description, "user".location AS user_location,
  "user".friends_count AS following_count, "user".followers_count AS follower_count,
  "user".statuses_count AS user_post_count,
  min(fetched_at) OVER (PARTITION BY "user".id) AS first_seen_at, fetched_at AS last_seen_at
FROM raw_posts
WHERE "user".id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user".id ORDER BY fetched_at DESC, id DESC) = 1
