WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), pasted AS (
  SELECT full_text, created_at, "user".id AS user_id
  FROM posts
  WHERE "user".id IS NOT NULL AND created_at IS NOT NULL
    AND contains(full_text, '#') AND NOT starts_with(full_text, 'RT @')
), periods AS (
  SELECT full_text, opening.created_at, count(DISTINCT later.user_id) AS authors
  FROM pasted AS opening JOIN pasted AS later USING (full_text)
  WHERE epoch_us(later.created_at) - epoch_us(opening.created_at) BETWEEN 0 AND 900000000
  GROUP BY ALL
)
SELECT full_text, max(authors) AS peak_authors, first(created_at ORDER BY authors DESC, created_at) AS peak_start,
  count(*) AS post_count, count(DISTINCT user_id) AS author_count
FROM pasted JOIN periods USING (full_text, created_at)
GROUP BY full_text
HAVING peak_authors >= 5
