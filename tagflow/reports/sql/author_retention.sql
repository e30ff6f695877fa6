WITH activity AS (
  SELECT hashtag, user_id, created_date,
    date_trunc('month', min(created_date) OVER (PARTITION BY hashtag, user_id))::DATE AS cohort_month
  FROM landing_posts
  WHERE user_id IS NOT NULL AND created_date IS NOT NULL
), cohorts AS (
  SELECT hashtag, cohort_month, count(DISTINCT user_id) AS cohort_authors FROM activity GROUP BY ALL
)
SELECT hashtag, cohort_month, date_diff('month', cohort_month, created_date)::INT AS months_later,
  count(DISTINCT user_id) AS active_authors, cohort_authors, active_authors / cohort_authors AS retention
FROM activity JOIN cohorts USING (hashtag, cohort_month)
GROUP BY hashtag, cohort_month, months_later, cohort_authors
