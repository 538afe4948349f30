-- The user extracts with id renamed user_id.
SELECT as_of, id AS user_id, username, display_name, created_at FROM user_snapshots
