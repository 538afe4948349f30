-- The stored likes after two rerun-safe loads: one row per distinct whole source row.
SELECT DISTINCT id, user_id, post_id, created_at FROM likes
