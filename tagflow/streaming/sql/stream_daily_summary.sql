SELECT hashtag, created_date, count(*) AS row_count,
  count(*) FILTER (starts_with(post_text, 'RT @')) AS repost_rows,
  max(follower_count) AS max_followers, max(run_date) AS last_run_date
FROM landing_posts
GROUP BY ALL
