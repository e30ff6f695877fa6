WITH audiences AS (
  SELECT hashtag, list(DISTINCT user_id) AS authors FROM landing_posts WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, len(a.authors) AS authors_a, len(b.authors) AS authors_b,
  len(list_intersect(a.authors, b.authors)) AS shared_authors,
  shared_authors / (authors_a + authors_b - shared_authors) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.hashtag < b.hashtag
