WITH pauses AS (
  SELECT "user".id AS user_id, id, created_at,
    epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY "user".id ORDER BY created_at) AS pause
  FROM raw_posts
  WHERE "user".id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
  FROM pauses
)
SELECT user_id, min(created_at) AS first_post_at, max(created_at) AS last_post_at,
  count(DISTINCT id) AS post_count
FROM numbered
GROUP BY user_id, session_no
