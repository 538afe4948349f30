-- The history with each changed current version closed at 2024-05-01.
WITH s AS (
    SELECT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00'
), closing AS (
    SELECT DISTINCT d.id FROM dim_users d JOIN s ON s.user_id = d.user_id
    WHERE d.is_current AND (d.username <> s.username OR d.display_name <> s.display_name)
)
SELECT id, user_id, username, display_name, created_at, from_date,
       CASE WHEN id IN (SELECT id FROM closing) THEN TIMESTAMPTZ '2024-05-01 00:00:00+00' ELSE to_date END AS to_date,
       CASE WHEN id IN (SELECT id FROM closing) THEN FALSE ELSE is_current END AS is_current
FROM dim_users
