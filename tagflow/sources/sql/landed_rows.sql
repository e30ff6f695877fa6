SELECT * EXCLUDE (run_date) FROM landing_posts
