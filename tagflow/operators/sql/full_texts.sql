SELECT id, full_text AS post_text FROM raw_posts
