-- Visits of each user, separated by pauses of more than 30 minutes.
WITH e AS (
    SELECT DISTINCT id, user_id, target_id, created_at FROM app_events
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
), t AS (
    SELECT DISTINCT user_id, created_at FROM e
), g AS (
    SELECT *, CASE WHEN created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM t
), s AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY created_at) AS visit FROM g
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(DISTINCT id) AS events, count(DISTINCT target_id) AS posts
FROM e JOIN s USING (user_id, created_at) GROUP BY user_id, visit
