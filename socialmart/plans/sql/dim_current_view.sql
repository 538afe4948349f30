-- One current version per non-NULL user: latest from_date, then highest id.
SELECT id, user_id, username, display_name, created_at, from_date, to_date, is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY from_date DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM dim_users WHERE is_current AND user_id IS NOT NULL
) WHERE rn = 1
