WITH parsed AS (
  SELECT *, CASE WHEN json_valid(json_text) THEN json_text END::JSON AS doc FROM post_lines
), checked AS (
  SELECT *, CASE
    WHEN json_text IS NULL OR regexp_full_match(json_text, '[ \t\r\n]*') THEN 'blank'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN json_type(doc, '$.user') NOT IN ('OBJECT', 'NULL')
      OR (doc ->> '$.id') IS NOT NULL
        AND try_cast(regexp_extract((doc -> '$.id')::VARCHAR, '^-?\d+$') AS BIGINT) IS NULL
      OR (doc ->> '$.user.id') IS NOT NULL
        AND try_cast(regexp_extract((doc -> '$.user.id')::VARCHAR, '^-?\d+$') AS BIGINT) IS NULL
      OR (doc ->> '$.user.friends_count') IS NOT NULL
        AND try_cast(regexp_extract((doc -> '$.user.friends_count')::VARCHAR, '^-?\d+$') AS INT) IS NULL
      OR (doc ->> '$.user.followers_count') IS NOT NULL
        AND try_cast(regexp_extract((doc -> '$.user.followers_count')::VARCHAR, '^-?\d+$') AS INT) IS NULL
      OR (doc ->> '$.user.statuses_count') IS NOT NULL
        AND try_cast(regexp_extract((doc -> '$.user.statuses_count')::VARCHAR, '^-?\d+$') AS INT) IS NULL
      OR (doc ->> '$.created_at') IS NOT NULL
        AND try_cast(regexp_extract(doc ->> '$.created_at', '^.+T.+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) IS NULL
      THEN 'bad_value'
    WHEN (doc ->> '$.id') IS NULL THEN 'no_id'
  END AS reason
  FROM parsed
), good AS MATERIALIZED (
  SELECT line_id, try_cast(doc ->> '$.id' AS BIGINT) AS id, try_cast(doc ->> '$.user.id' AS BIGINT) AS user_id,
    try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AS created_at, doc ->> '$.full_text' AS full_text
  FROM checked
  WHERE reason IS NULL AND (doc ->> '$.lang') = 'pt'
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM good
), landed AS (
  SELECT *
  FROM tagged
  WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma')
    AND created_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY created_at DESC, id DESC, line_id DESC) <= 10000
)
SELECT upper(tag) AS hashtag, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
  count(*) AS row_count, count(DISTINCT user_id) AS author_count
FROM landed
GROUP BY ALL
