-- The copy of the user extracts, exactly the source rows.
SELECT as_of, id, username, display_name, created_at FROM user_snapshots
