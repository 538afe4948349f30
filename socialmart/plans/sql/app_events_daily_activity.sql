-- Distinct events and users per UTC day and folded event type.
WITH e AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
           nullif(regexp_replace(regexp_replace(lower(event_type), '^\s+|\s+$', '', 'g'), '[\s\-]+', '_', 'g'), '') AS event_type,
           id, user_id
    FROM app_events WHERE created_at IS NOT NULL
)
SELECT day, event_type, count(DISTINCT id) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY day, event_type
