WITH cells AS (
  SELECT hashtag, date_trunc('week', created_date)::DATE AS week_start,
    lower(trim(split_part(user_location, ',', 1), ' ')) AS place, count(DISTINCT user_id) AS author_count
  FROM landing_posts
  WHERE user_id IS NOT NULL AND created_date IS NOT NULL AND place <> ''
  GROUP BY ALL
), totals AS (
  SELECT *, sum(author_count) OVER (PARTITION BY hashtag, week_start) AS in_week,
    sum(author_count) OVER (PARTITION BY hashtag, place) AS in_place,
    sum(author_count) OVER (PARTITION BY hashtag) AS in_all
  FROM cells
)
SELECT hashtag, week_start, place, author_count, in_week * in_place / in_all AS expected_authors,
  author_count / expected_authors AS lift
FROM totals
WHERE author_count >= 3 AND author_count * in_all >= 2 * in_week * in_place
