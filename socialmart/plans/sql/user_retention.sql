-- Share of each month's sign-ups that is active in every later month.
WITH u AS (
    SELECT user_id, CAST(date_trunc('month', timezone('UTC', min(created_at))) AS DATE) AS cohort_month
    FROM dim_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(created_at) IS NOT NULL
), a AS (
    SELECT author_id AS user_id, id, created_at FROM posts
    UNION ALL SELECT author_id, id, created_at FROM comments
    UNION ALL SELECT user_id, id, created_at FROM likes
    UNION ALL SELECT user_id, id, created_at FROM app_events
), m AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS activity_month
    FROM a WHERE id IS NOT NULL AND created_at IS NOT NULL
), n AS (SELECT cohort_month, count(*) AS users FROM u GROUP BY cohort_month)
SELECT cohort_month, activity_month, any_value(users) AS users, count(*) AS active_users,
       count(*) / any_value(users) AS retention
FROM m JOIN u USING (user_id) JOIN n USING (cohort_month)
WHERE activity_month >= cohort_month GROUP BY cohort_month, activity_month
