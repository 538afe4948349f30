-- App events created in April 2024 (UTC).
SELECT * FROM app_events
WHERE created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
