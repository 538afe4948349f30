-- Open versions of the user history.
SELECT * FROM dim_users WHERE is_current
