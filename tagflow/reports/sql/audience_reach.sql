WITH authors AS (
  SELECT hashtag, date_trunc('month', created_date)::DATE AS month_start, user_id,
    max(greatest(follower_count, 0)) AS most, sum(greatest(follower_count, 0)) AS total
  FROM landing_posts
  WHERE user_id IS NOT NULL AND created_date IS NOT NULL
  GROUP BY ALL
)
SELECT hashtag, month_start, count(*) AS author_count, sum(most)::BIGINT AS reach,
  sum(total)::BIGINT AS impressions
FROM authors
GROUP BY ALL
