SELECT * EXCLUDE (post_id, run_date) FROM landing_keyed
