WITH arrivals AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
), months AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month_start, count(*) AS n,
    count(*) FILTER (date_diff('month', created_at AT TIME ZONE 'UTC', fetched_at AT TIME ZONE 'UTC') > 0) AS late,
    list_sort(list(floor((epoch_us(fetched_at) - epoch_us(created_at)) / 1e6)::BIGINT)) AS delays
  FROM arrivals
  WHERE created_at IS NOT NULL
  GROUP BY ALL
)
SELECT month_start, n AS post_count, late AS after_month_posts, delays[(n + 1) // 2] AS median_seconds,
  delays[(95 * n + 99) // 100] AS p95_seconds, delays[n] AS max_seconds
FROM months
