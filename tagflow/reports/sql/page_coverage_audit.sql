WITH pages AS (
  SELECT search_id, page_no, count(*) AS saved,
    list_filter(coalesce(first(posts ORDER BY page_id DESC), []), lambda post: post IS NOT NULL) AS entries
  FROM search_pages
  GROUP BY search_id, page_no
)
SELECT search_id, sum(saved)::BIGINT AS saved_pages, count(*) AS page_count,
  greatest(max(page_no), 0) - count(*) FILTER (page_no >= 1) AS missing_pages,
  count(*) FILTER (len(entries) = 0) AS empty_pages, sum(len(entries))::BIGINT AS entry_count,
  list_unique(flatten(list(list_transform(entries, lambda post: post.id))))::BIGINT AS distinct_posts
FROM pages
GROUP BY search_id
