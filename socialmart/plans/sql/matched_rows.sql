-- Current versions that some staged row (2024-05-01) of the same user changes.
WITH s AS (
    SELECT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00'
)
SELECT d.* FROM dim_users d
WHERE d.is_current AND EXISTS (
    SELECT 1 FROM s WHERE s.user_id = d.user_id
      AND (d.username <> s.username OR d.display_name <> s.display_name))
