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
)
SELECT line_id, (doc ->> '$.id')::BIGINT AS id, (doc ->> '$.created_at')::TIMESTAMPTZ AS created_at,
  doc ->> '$.lang' AS lang, doc ->> '$.full_text' AS full_text, (doc ->> '$.user.id')::BIGINT AS user_id,
  doc ->> '$.user.screen_name' AS screen_name, doc ->> '$.user.description' AS user_description,
  doc ->> '$.user.location' AS user_location, (doc ->> '$.user.friends_count')::INT AS following_count,
  (doc ->> '$.user.followers_count')::INT AS follower_count,
  (doc ->> '$.user.statuses_count')::INT AS user_post_count
FROM checked
WHERE reason IS NULL
