SELECT id, fetched_at, created_at FROM raw_posts WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
