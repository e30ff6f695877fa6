WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
  WHERE lang = 'pt'
), spellings AS (
  SELECT translate(regexp_replace(tag, '[\pM_]', '', 'g'), 'áàâãçéêíóôõúü', 'aaaaceeiooouu') AS family,
    tag, count(*) AS post_count
  FROM tagged
  GROUP BY tag
)
SELECT *, post_count / sum(post_count) OVER (PARTITION BY family) AS spelling_share
FROM spellings
QUALIFY count(*) OVER (PARTITION BY family) > 1
