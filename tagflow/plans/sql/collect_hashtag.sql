WITH tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM raw_posts
)
SELECT "user".id AS user_id, full_text AS post_text, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
  "user".screen_name, "user".description AS user_description, "user".location AS user_location,
  "user".friends_count AS following_count, "user".followers_count AS follower_count,
  "user".statuses_count AS user_post_count, upper(tag) AS hashtag
FROM tagged
WHERE tag = 'covid19' AND lang = 'pt' AND created_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
QUALIFY row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC, fetched_at DESC) <= 10000
