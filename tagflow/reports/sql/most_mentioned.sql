WITH mentions AS (
  SELECT hashtag, date_trunc('month', created_date)::DATE AS month_start, user_id,
    lower(unnest(regexp_extract_all(post_text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1))) AS account_name
  FROM landing_posts
  WHERE user_id IS NOT NULL AND created_date IS NOT NULL AND NOT starts_with(post_text, 'RT @')
), counts AS (
  SELECT hashtag, month_start, account_name, count(DISTINCT user_id) AS author_count FROM mentions GROUP BY ALL
)
SELECT hashtag, month_start, (row_number() OVER by_authors)::INT AS rank_no, account_name, author_count
FROM counts
WINDOW by_authors AS (PARTITION BY hashtag, month_start ORDER BY author_count DESC, account_name)
QUALIFY rank_no <= 10
