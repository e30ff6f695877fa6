WITH days AS (
  SELECT DISTINCT user_id, hashtag, created_date FROM landing_posts
), followed AS (
  SELECT a.user_id, a.created_date, a.hashtag AS from_hashtag, b.hashtag AS to_hashtag,
    min(b.created_date - a.created_date) AS gap
  FROM days AS a JOIN days AS b ON a.user_id = b.user_id AND a.hashtag <> b.hashtag
  WHERE b.created_date - a.created_date BETWEEN 1 AND 14
  GROUP BY ALL
)
SELECT from_hashtag, to_hashtag, count(*) AS followed_days, count(DISTINCT user_id) AS author_count,
  avg(gap) AS mean_gap_days
FROM followed
GROUP BY ALL
