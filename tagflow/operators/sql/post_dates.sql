SELECT id, created_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date FROM raw_posts
