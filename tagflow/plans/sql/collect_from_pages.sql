WITH pages AS (
  SELECT * FROM search_pages
  QUALIFY row_number() OVER (PARTITION BY search_id, page_no ORDER BY page_id DESC) = 1
), entries AS (
  SELECT search_id, keyword, page_no, unnest(posts) AS post, generate_subscripts(posts, 1) AS place FROM pages
), kept AS (
  SELECT keyword, post.*
  FROM entries
  WHERE post IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY page_no, place) <= 10000
)
SELECT "user".id AS user_id, full_text AS post_text, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
  "user".screen_name, "user".description AS user_description, "user".location AS user_location,
  "user".friends_count AS following_count, "user".followers_count AS follower_count,
  "user".statuses_count AS user_post_count, upper(keyword) AS hashtag
FROM kept
