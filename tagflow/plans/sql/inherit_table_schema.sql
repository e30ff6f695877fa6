SELECT nullif(hashtag, '') AS hashtag, count(*) AS row_count, count(*) - count(post_id) AS rows_without_id,
  count(DISTINCT post_id) AS distinct_posts, max(post_id) AS max_post_id
FROM (FROM landing_posts UNION ALL BY NAME FROM landing_keyed)
GROUP BY ALL
