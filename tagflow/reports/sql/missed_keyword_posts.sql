WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), named AS (
  SELECT id, keyword, lower(full_text) AS text,
    list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1)) AS tags,
    list_min(list_filter(tags, lambda tag: contains(tag, keyword))) AS near_tag
  FROM posts
  JOIN unnest(['covid19', 'pneumonia', 'gripe', 'sinusite', 'asma']) AS watch_list(keyword)
    ON contains(lower(full_text), keyword)
  WHERE lang = 'pt'
)
SELECT id, keyword,
  CASE
    WHEN near_tag IS NOT NULL THEN 'longer_tag'
    WHEN list_contains(regexp_extract_all(text, '[\pL\pM\pN_]+'), keyword) THEN 'bare_word'
    ELSE 'inside_word'
  END AS miss_kind,
  near_tag
FROM named
WHERE NOT list_contains(tags, keyword)
