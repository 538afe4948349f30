-- The history after merging the 2024-05-01 extract, without the generated ids.
WITH s0 AS (
    SELECT DISTINCT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00' AND id IS NOT NULL
), s AS (
    SELECT * FROM s0 WHERE user_id IN (SELECT user_id FROM s0 GROUP BY user_id HAVING count(*) = 1)
), chg AS (
    SELECT d.id AS dim_id, d.user_id FROM dim_users d JOIN s ON s.user_id = d.user_id
    WHERE d.is_current AND (d.username <> s.username OR d.display_name <> s.display_name)
), opened AS (
    SELECT * FROM s
    WHERE user_id IN (SELECT user_id FROM chg)
       OR user_id NOT IN (SELECT user_id FROM dim_users WHERE is_current AND user_id IS NOT NULL)
)
SELECT user_id, username, display_name, created_at, from_date,
       CASE WHEN id IN (SELECT dim_id FROM chg) THEN TIMESTAMPTZ '2024-05-01 00:00:00+00' ELSE to_date END AS to_date,
       CASE WHEN id IN (SELECT dim_id FROM chg) THEN FALSE ELSE is_current END AS is_current
FROM dim_users
UNION ALL
SELECT user_id, username, display_name, created_at, TIMESTAMPTZ '2024-05-01 00:00:00+00',
       CAST(NULL AS TIMESTAMPTZ), TRUE
FROM opened
