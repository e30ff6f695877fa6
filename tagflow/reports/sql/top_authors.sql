WITH authors AS (
  SELECT hashtag, user_id, count(*) AS row_count, count(DISTINCT created_date) AS active_days,
    first(landing_posts ORDER BY run_date DESC, created_date DESC, follower_count DESC, screen_name DESC) AS latest
  FROM landing_posts
  WHERE user_id IS NOT NULL
  GROUP BY ALL
)
SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY row_count DESC, user_id))::INT AS rank_no,
  user_id, latest.screen_name, latest.follower_count, row_count, active_days
FROM authors
QUALIFY rank_no <= 20
