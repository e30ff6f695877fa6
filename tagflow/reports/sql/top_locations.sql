WITH places AS (
  SELECT hashtag, lower(trim(split_part(user_location, ',', 1), ' ')) AS place,
    count(DISTINCT user_id) AS author_count, count(*) AS row_count
  FROM landing_posts
  WHERE user_id IS NOT NULL AND place <> ''
  GROUP BY ALL
)
SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY author_count DESC, place))::INT AS rank_no,
  place, author_count, row_count
FROM places
QUALIFY rank_no <= 20
