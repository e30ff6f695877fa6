WITH posts AS (
  SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), tagged AS (
  SELECT *,
    unnest(list_distinct(regexp_extract_all(lower(full_text), '(?:^|[^\pL\pM\pN_&])#([\pL\pM\pN_]+)', 1))) AS tag
  FROM posts
), weeks AS (
  SELECT date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start, tag, count(*) AS post_count
  FROM tagged
  WHERE lang = 'pt' AND created_at IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT this.*, coalesce(earlier.post_count, 0) AS previous_count
  FROM weeks AS this
  LEFT JOIN weeks AS earlier ON earlier.tag = this.tag AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
  (row_number() OVER (PARTITION BY week_start ORDER BY post_count - previous_count DESC, tag))::INT AS rank_no,
  tag, post_count, previous_count
FROM compared
WHERE post_count > previous_count
QUALIFY rank_no <= 10
