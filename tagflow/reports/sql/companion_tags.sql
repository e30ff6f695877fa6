WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
), uses AS (
  SELECT id, tag, count(*) OVER (PARTITION BY tag) AS tag_posts,
    tag IN ('covid19', 'pneumonia', 'gripe', 'sinusite', 'asma') AS is_watched
  FROM tagged
  WHERE lang = 'pt'
)
SELECT upper(watched.tag) AS hashtag,
  (row_number() OVER (PARTITION BY watched.tag ORDER BY count(*) DESC, other.tag))::INT AS rank_no,
  other.tag, count(*) AS shared_posts, other.tag_posts,
  count(*) * (SELECT count(*) FROM posts WHERE lang = 'pt') / (other.tag_posts * watched.tag_posts) AS lift
FROM uses AS watched JOIN uses AS other USING (id)
WHERE watched.is_watched AND NOT other.is_watched
GROUP BY watched.tag, watched.tag_posts, other.tag, other.tag_posts
QUALIFY rank_no <= 20
