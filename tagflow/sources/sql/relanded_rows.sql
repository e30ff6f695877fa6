SELECT * EXCLUDE (run_date) FROM landing_posts
UNION ALL
SELECT * EXCLUDE (post_id, run_date) FROM landing_keyed
