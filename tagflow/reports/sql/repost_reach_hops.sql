WITH RECURSIVE edges AS (
  SELECT DISTINCT lower(regexp_extract(full_text, '^RT @([A-Za-z0-9_]+): ', 1)) AS src,
    lower("user".screen_name) AS dst
  FROM raw_posts
  WHERE regexp_matches(full_text, '^RT @([A-Za-z0-9_]+): ') AND src <> dst
), reached(account_name, source_name, hops, reached_via) USING KEY (account_name) AS (
  (SELECT src, src, 0, NULL::VARCHAR FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
  UNION ALL
  SELECT dst, source_name, hops + 1, min(src)
  FROM reached JOIN edges ON src = account_name
  WHERE dst NOT IN (SELECT account_name FROM recurring.reached)
  GROUP BY ALL
)
SELECT * FROM reached
