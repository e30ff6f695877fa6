SELECT page_id, post.id, post.created_at, post.lang, post.full_text, post."user".id AS user_id
FROM (SELECT page_id, unnest(posts) AS post FROM search_pages)
WHERE post IS NOT NULL
