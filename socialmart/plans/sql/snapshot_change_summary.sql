-- Users per category for each extract against the previous one.
WITH days AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev FROM (SELECT DISTINCT as_of FROM user_snapshots)
), rows_ AS (
    SELECT DISTINCT as_of, id, username, display_name, created_at FROM user_snapshots WHERE id IS NOT NULL
), per AS (
    SELECT as_of, id, count(*) > 1 AS conflict, any_value(username) AS username,
           any_value(display_name) AS display_name
    FROM rows_ GROUP BY as_of, id
), today AS (
    SELECT d.as_of AS day, p.* EXCLUDE (as_of) FROM days d JOIN per p ON p.as_of = d.as_of WHERE d.prev IS NOT NULL
), yday AS (
    SELECT d.as_of AS day, p.* EXCLUDE (as_of) FROM days d JOIN per p ON p.as_of = d.prev WHERE d.prev IS NOT NULL
), j AS (
    SELECT coalesce(t.day, y.day) AS day,
           CASE WHEN coalesce(t.conflict, FALSE) OR coalesce(y.conflict, FALSE) THEN 'conflict'
                WHEN y.id IS NULL THEN 'new'
                WHEN t.id IS NULL THEN 'deleted'
                WHEN coalesce(t.username <> y.username OR t.display_name <> y.display_name, FALSE) THEN 'changed'
                WHEN t.username IS DISTINCT FROM y.username OR t.display_name IS DISTINCT FROM y.display_name THEN 'null_only'
                ELSE 'unchanged' END AS category
    FROM today t FULL OUTER JOIN yday y ON t.day = y.day AND t.id = y.id
), cats AS (
    SELECT d.as_of AS day, c.category
    FROM days d, (VALUES ('new'), ('deleted'), ('changed'), ('null_only'), ('unchanged'), ('conflict')) c(category)
    WHERE d.prev IS NOT NULL
)
SELECT c.day AS as_of, c.category, CAST(count(j.day) AS BIGINT) AS users
FROM cats c LEFT JOIN j ON j.day = c.day AND j.category = c.category
GROUP BY c.day, c.category
