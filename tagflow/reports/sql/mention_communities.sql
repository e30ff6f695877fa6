WITH RECURSIVE mentions AS (
  SELECT lower("user".screen_name) AS src,
    lower(unnest(regexp_extract_all(full_text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1))) AS dst
  FROM raw_posts
), edges AS (
  SELECT DISTINCT src, dst FROM mentions WHERE src <> dst
), mutual AS (
  SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges
), voters AS (
  SELECT src, dst FROM mutual UNION SELECT src, src FROM mutual
), votes AS (
  SELECT DISTINCT src AS account_name, src AS community, 0 AS step FROM voters
  UNION ALL
  SELECT dst, first(community ORDER BY n DESC, community), step + 1
  FROM (SELECT dst, community, step, count(*) AS n FROM voters JOIN votes ON account_name = src GROUP BY ALL)
  WHERE step < 10
  GROUP BY dst, step
)
SELECT account_name, community, count(*) OVER (PARTITION BY community) AS community_size
FROM votes
WHERE step = 10
