SELECT id, fetched_at, lang FROM raw_posts WHERE lang = 'pt'
