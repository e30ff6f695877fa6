WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
)
SELECT "user".id AS user_id, full_text AS post_text, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
  "user".screen_name, "user".description AS user_description, "user".location AS user_location,
  "user".friends_count AS following_count, "user".followers_count AS follower_count,
  "user".statuses_count AS user_post_count, upper(tag) AS hashtag,
  date_trunc('month', created_date)::DATE AS run_date
FROM tagged
WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma')
  AND lang = 'pt' AND created_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
QUALIFY row_number() OVER (
  PARTITION BY run_date, tag ORDER BY created_at DESC, id DESC, fetched_at DESC
) <= 10000
