-- Per staged row (2024-05-01) and current version of the same user: changed, 3-valued.
WITH s AS (
    SELECT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00'
)
SELECT s.user_id, d.id AS dim_id, s.username, s.display_name,
       (d.username <> s.username OR d.display_name <> s.display_name) AS changed
FROM s JOIN dim_users d ON d.user_id = s.user_id AND d.is_current
