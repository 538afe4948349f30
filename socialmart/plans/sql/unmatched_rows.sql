-- Staged rows (2024-05-01) whose user has no current version; NULL keys never match.
WITH s AS (
    SELECT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00'
)
SELECT s.* FROM s
WHERE NOT EXISTS (SELECT 1 FROM dim_users d WHERE d.is_current AND d.user_id = s.user_id)
