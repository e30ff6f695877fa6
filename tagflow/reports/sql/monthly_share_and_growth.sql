WITH months AS (
  SELECT hashtag, date_trunc('month', created_date)::DATE AS month_start, count(*) AS row_count
  FROM landing_posts
  WHERE created_date IS NOT NULL
  GROUP BY ALL
)
SELECT this.*, this.row_count / sum(this.row_count) OVER (PARTITION BY this.month_start) AS month_share,
  (rank() OVER (PARTITION BY this.month_start ORDER BY this.row_count DESC))::INT AS rank_no,
  coalesce(earlier.row_count, 0) AS previous_count,
  (this.row_count - earlier.row_count) / earlier.row_count AS growth
FROM months AS this
LEFT JOIN months AS earlier
  ON earlier.hashtag = this.hashtag AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
