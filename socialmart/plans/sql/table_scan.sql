-- The stored user history as is.
SELECT id, user_id, username, display_name, created_at, from_date, to_date, is_current FROM dim_users
