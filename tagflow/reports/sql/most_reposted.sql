WITH messages AS (
  SELECT hashtag, lower(regexp_extract(post_text, '^RT @([A-Za-z0-9_]+): ', 1)) AS source_name,
    regexp_replace(post_text, '^RT @([A-Za-z0-9_]+): ', '') AS quoted_text,
    count(DISTINCT user_id) AS reposter_count, min(created_date) AS first_date
  FROM landing_posts
  WHERE user_id IS NOT NULL AND regexp_matches(post_text, '^RT @([A-Za-z0-9_]+): ')
  GROUP BY ALL
)
SELECT hashtag, (row_number() OVER by_reposters)::INT AS rank_no, * EXCLUDE (hashtag)
FROM messages
WINDOW by_reposters AS (PARTITION BY hashtag ORDER BY reposter_count DESC, source_name, quoted_text)
QUALIFY rank_no <= 10
