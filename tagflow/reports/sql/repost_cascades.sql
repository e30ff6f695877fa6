WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), reposts AS (
  SELECT id, created_at, "user".id AS user_id,
    lower(regexp_extract(full_text, '^RT @([A-Za-z0-9_]+): ', 1)) AS account,
    regexp_replace(full_text, '^RT @([A-Za-z0-9_]+): ', '') AS quoted
  FROM posts
  WHERE regexp_matches(full_text, '^RT @([A-Za-z0-9_]+): ')
), traced AS (
  SELECT reposts.id, reposts.created_at, user_id, max(posts.id) AS original_id
  FROM reposts JOIN posts ON lower(posts."user".screen_name) = account AND posts.id < reposts.id
  WHERE NOT regexp_matches(full_text, '^RT @([A-Za-z0-9_]+): ')
    AND (full_text = quoted OR ends_with(quoted, '…') AND starts_with(full_text, left(quoted, -1)))
  GROUP BY ALL
)
SELECT original_id, count(*) AS repost_count, count(DISTINCT user_id) AS reposter_count,
  min(created_at) AS first_repost_at, max(created_at) AS last_repost_at
FROM traced
GROUP BY ALL
