WITH counts AS (
  SELECT hashtag, created_date, count(*) AS n FROM landing_posts WHERE created_date IS NOT NULL GROUP BY ALL
), days AS (
  SELECT unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE AS created_date
  FROM counts
), series AS (
  SELECT hashtag, created_date, coalesce(n, 0) AS row_count
  FROM (SELECT DISTINCT hashtag, days.created_date FROM counts, days)
  LEFT JOIN counts USING (hashtag, created_date)
), hashtags AS (
  SELECT DISTINCT hashtag FROM counts
), wanted AS (
  SELECT a.hashtag AS lead_hashtag, b.hashtag AS follow_hashtag, unnest(range(15))::INT AS lag_days
  FROM hashtags AS a JOIN hashtags AS b ON a.hashtag <> b.hashtag
)
SELECT wanted.*, count(y.row_count) AS day_count,
  CASE WHEN day_count >= 3 THEN nullif(corr(x.row_count, y.row_count), 'NaN') END AS correlation
FROM wanted
JOIN series AS x ON x.hashtag = lead_hashtag
LEFT JOIN series AS y ON y.hashtag = follow_hashtag AND y.created_date = x.created_date + lag_days
GROUP BY lead_hashtag, follow_hashtag, lag_days
