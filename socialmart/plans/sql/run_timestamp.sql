-- Each current version's id stamped with the run's load time.
SELECT id, TIMESTAMPTZ '2024-05-04 00:00:00+00' AS stamped_at FROM dim_users WHERE is_current
