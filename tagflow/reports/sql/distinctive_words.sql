WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, hashtag, post_text, count(*) OVER () AS all_rows,
    count(*) OVER (PARTITION BY hashtag) AS hashtag_rows
  FROM landing_posts
  WHERE post_text IS NOT NULL
), pieces AS (
  SELECT *, unnest(regexp_split_to_array(lower(post_text), '[\pZ\x09-\x0D\x85]')) AS piece FROM texts
), words AS (
  SELECT *, unnest(regexp_extract_all(piece, '[\pL\pM]{3,}')) AS word
  FROM pieces
  WHERE NOT regexp_matches(piece, '#|@|://')
), counts AS (
  SELECT hashtag, word, all_rows, hashtag_rows, count(DISTINCT row_no) AS row_count FROM words GROUP BY ALL
), lifts AS (
  SELECT *, row_count * all_rows / (hashtag_rows * sum(row_count) OVER (PARTITION BY word)) AS lift FROM counts
)
SELECT hashtag, (row_number() OVER (PARTITION BY hashtag ORDER BY row_count DESC, word))::INT AS rank_no,
  word, row_count, lift
FROM lifts
WHERE lift >= 1.5
QUALIFY rank_no <= 25
