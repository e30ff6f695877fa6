WITH RECURSIVE mentions AS (
  SELECT lower("user".screen_name) AS src,
    lower(unnest(regexp_extract_all(full_text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1))) AS dst
  FROM raw_posts
), edges AS (
  SELECT DISTINCT src, dst FROM mentions WHERE src <> dst
), accounts AS (
  SELECT account_name, count(*) FILTER (is_in) AS in_degree, count(*) FILTER (NOT is_in) AS out_degree,
    count(*) OVER () AS n
  FROM (SELECT unnest([src, dst]) AS account_name, unnest([false, true]) AS is_in FROM edges)
  GROUP BY account_name
), scores AS (
  SELECT *, 0 AS step, 1 / n AS score FROM accounts
  UNION ALL
  SELECT account_name, in_degree, out_degree, n, step + 1,
    0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (out_degree = 0) OVER (), 0) / n)
  FROM scores
  LEFT JOIN (
    SELECT dst, sum(score / out_degree) AS received FROM edges JOIN scores ON account_name = src GROUP BY dst
  ) ON dst = account_name
  WHERE step < 20
)
SELECT account_name, score, in_degree, out_degree FROM scores WHERE step = 20
