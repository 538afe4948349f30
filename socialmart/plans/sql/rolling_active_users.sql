-- Exact distinct users of the last 7 and 28 days, and those who came back, per day.
WITH active AS (
    SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS active_day, user_id
    FROM (SELECT user_id, created_at FROM app_events UNION ALL SELECT user_id, created_at FROM likes)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), near AS (
    SELECT active_day + CAST(age AS INTEGER) AS day, user_id, age
    FROM active CROSS JOIN range(28) AS ages(age)
), users AS (
    SELECT day, user_id, min(age) AS latest, count(*) FILTER (WHERE age BETWEEN 7 AND 13) AS before
    FROM near GROUP BY day, user_id
)
SELECT day, count(*) FILTER (WHERE latest < 7) AS active_7, count(*) AS active_28,
       count(*) FILTER (WHERE latest < 7 AND before > 0) AS returning_7
FROM users GROUP BY day
