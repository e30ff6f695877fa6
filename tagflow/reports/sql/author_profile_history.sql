WITH snapshots AS (
  SELECT "user".id AS user_id, fetched_at,
    first(["user".screen_name, "user".description, "user".location] ORDER BY id DESC) AS profile
  FROM raw_posts
  WHERE "user".id IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY fetched_at) AS is_new
  FROM snapshots
), numbered AS (
  SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY fetched_at))::INT AS version_no
  FROM changes
)
SELECT user_id, version_no, profile[1] AS screen_name, profile[2] AS user_description,
  profile[3] AS user_location, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to, count(*) AS snapshot_count
FROM numbered
GROUP BY user_id, version_no, profile
