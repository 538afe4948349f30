-- Staged rows (2024-05-01) that differ from a current version, once per such pair.
WITH s AS (
    SELECT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00'
)
SELECT s.user_id, s.username, s.display_name, s.created_at
FROM s JOIN dim_users d ON d.user_id = s.user_id AND d.is_current
WHERE coalesce(d.username <> s.username OR d.display_name <> s.display_name, FALSE)
