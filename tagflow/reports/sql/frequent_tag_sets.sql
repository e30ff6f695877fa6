WITH RECURSIVE posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
), sets AS (
  SELECT id, [tag] AS tags FROM tagged
  UNION ALL
  SELECT id, list_append(tags, tag) FROM sets JOIN tagged USING (id) WHERE tag > tags[-1] AND len(tags) < 4
)
SELECT array_to_string(tags, ' ') AS tag_set, len(tags)::INT AS set_size, count(*) AS post_count,
  count(*) / (SELECT count(DISTINCT id) FROM tagged) AS support
FROM sets
WHERE len(tags) > 1
GROUP BY tags
HAVING count(*) >= 3 AND count(*) * 2000 >= (SELECT count(DISTINCT id) FROM tagged)
