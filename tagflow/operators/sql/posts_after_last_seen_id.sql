SELECT id, fetched_at
FROM raw_posts
WHERE id > (SELECT max(id) FROM raw_posts WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') IS NOT FALSE
