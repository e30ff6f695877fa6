SELECT page_id, '#' || keyword AS search_term, upper(keyword) AS hashtag FROM search_pages
