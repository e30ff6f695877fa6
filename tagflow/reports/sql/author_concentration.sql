WITH ranked AS (
  SELECT hashtag, count(*) AS x, row_number() OVER (PARTITION BY hashtag ORDER BY count(*)) AS i,
    count(*) OVER (PARTITION BY hashtag) AS n
  FROM landing_posts
  WHERE user_id IS NOT NULL
  GROUP BY hashtag, user_id
)
SELECT hashtag, n AS author_count, sum(x)::BIGINT AS row_count, max(x) / sum(x) AS top_author_share,
  sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share,
  sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM ranked
GROUP BY hashtag, n
