-- The ten posts with the highest faded score per hour: half is left after six hours, nothing after a day.
WITH given AS (
    SELECT DISTINCT 'like' AS kind, id, post_id, created_at, 2 AS weight FROM likes
    UNION ALL
    SELECT DISTINCT 'comment', id, post_id, created_at, 5 FROM comments
), scores AS (
    SELECT date_trunc('hour', created_at) + to_hours(CAST(k AS INTEGER)) AS hour, post_id,
           sum(weight * pow(0.5, (k + 1 - (epoch_us(created_at) - epoch_us(date_trunc('hour', created_at))) / 3.6e9) / 6)) AS score
    FROM given CROSS JOIN range(24) AS hours(k)
    WHERE id IS NOT NULL AND post_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT hour, rank, post_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY round(score, 12) DESC, post_id) AS rank FROM scores)
WHERE rank <= 10
