WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY created_at DESC NULLS LAST, id DESC))::INT AS rank_no,
  id, created_at
FROM tagged
WHERE lang = 'pt'
QUALIFY rank_no <= 100
