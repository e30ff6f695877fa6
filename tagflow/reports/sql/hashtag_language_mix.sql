WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
)
SELECT upper(tag) AS hashtag, lang, count(*) AS post_count,
  count(*) / sum(count(*)) OVER (PARTITION BY tag) AS lang_share
FROM tagged
WHERE tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma')
GROUP BY tag, lang
