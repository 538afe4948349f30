-- History rows breaking its rules: one row per (check, id), by pairwise comparison.
SELECT 'null_key' AS "check", id, user_id FROM dim_users WHERE user_id IS NULL
UNION ALL
SELECT 'two_current', d.id, d.user_id FROM dim_users d
WHERE d.is_current AND d.user_id IS NOT NULL
  AND (SELECT count(*) FROM dim_users e WHERE e.user_id = d.user_id AND e.is_current) > 1
UNION ALL
SELECT 'flag_mismatch', id, user_id FROM dim_users
WHERE (is_current AND to_date IS NOT NULL) OR (NOT is_current AND to_date IS NULL)
UNION ALL
SELECT 'empty_interval', id, user_id FROM dim_users WHERE to_date <= from_date
UNION ALL
SELECT 'overlap', d.id, d.user_id FROM dim_users d
WHERE d.user_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM dim_users e
    WHERE e.user_id = d.user_id AND e.id <> d.id
      AND greatest(d.from_date, e.from_date)
          < least(coalesce(d.to_date, TIMESTAMPTZ '9999-12-31 00:00:00+00'),
                  coalesce(e.to_date, TIMESTAMPTZ '9999-12-31 00:00:00+00')))
