WITH ranked AS (
  SELECT run_date, hashtag, row_number() OVER alike AS copy_no, rank() OVER alike = 1 AS in_first_run
  FROM landing_posts
  WINDOW alike AS (PARTITION BY hashtag, user_id, created_date, post_text ORDER BY run_date)
)
SELECT run_date, hashtag, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS new_rows,
  count(*) FILTER (in_first_run AND copy_no > 1) AS same_run_repeats,
  count(*) FILTER (NOT in_first_run) AS seen_before_rows
FROM ranked
GROUP BY ALL
