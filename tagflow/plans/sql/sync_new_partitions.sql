SELECT nullif(hashtag, '') AS hashtag, count(*) FILTER (post_id IS NULL) AS rows_before, count(*) AS rows_after,
  bool_and(post_id IS NOT NULL) AS is_new
FROM (FROM landing_posts UNION ALL BY NAME FROM landing_keyed)
GROUP BY ALL
