-- Versions valid at 2024-03-15 00:00 UTC (half-open intervals).
SELECT * FROM dim_users
WHERE from_date <= TIMESTAMPTZ '2024-03-15 00:00:00+00'
  AND (to_date IS NULL OR TIMESTAMPTZ '2024-03-15 00:00:00+00' < to_date)
