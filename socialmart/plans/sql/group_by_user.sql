-- Distinct current (user_id, username, display_name) with the number of current rows.
SELECT user_id, username, display_name, count(*) AS versions
FROM dim_users WHERE is_current
GROUP BY user_id, username, display_name
