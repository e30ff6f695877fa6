WITH RECURSIVE posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
), uses AS (
  SELECT id, tag, count(*) OVER (PARTITION BY tag) AS tag_posts FROM tagged
), links AS (
  SELECT a.tag, b.tag AS other
  FROM uses AS a JOIN uses AS b ON a.id = b.id AND a.tag <> b.tag
  GROUP BY a.tag, b.tag, a.tag_posts, b.tag_posts
  HAVING count(*) >= 2 AND count(*) * 10 >= a.tag_posts + b.tag_posts - count(*)
), reached AS (
  SELECT tag, tag AS member FROM links
  UNION
  SELECT reached.tag, links.other FROM reached JOIN links ON links.tag = reached.member
)
SELECT tag, min(member) AS cluster_tag, count(*) AS cluster_size FROM reached GROUP BY ALL
