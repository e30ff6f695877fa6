WITH months AS (
  SELECT "user".id AS user_id, date_trunc('month', fetched_at AT TIME ZONE 'UTC')::DATE AS month_start,
    first("user".followers_count ORDER BY fetched_at DESC, id DESC) AS follower_count
  FROM raw_posts
  WHERE "user".id IS NOT NULL AND "user".followers_count >= 0
  GROUP BY ALL
)
SELECT *, lag(month_start) OVER by_month AS previous_month,
  follower_count::BIGINT - lag(follower_count) OVER by_month AS follower_change
FROM months
WINDOW by_month AS (PARTITION BY user_id ORDER BY month_start)
