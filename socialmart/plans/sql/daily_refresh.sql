-- Engagement after the 2024-05-01 run: scores over the merged history's current users.
WITH s0 AS (
    SELECT DISTINCT id AS user_id, username, display_name, created_at FROM user_snapshots
    WHERE as_of = TIMESTAMPTZ '2024-05-01 00:00:00+00' AND id IS NOT NULL
), s AS (
    SELECT * FROM s0 WHERE user_id IN (SELECT user_id FROM s0 GROUP BY user_id HAVING count(*) = 1)
), chg AS (
    SELECT d.id AS dim_id, d.user_id FROM dim_users d JOIN s ON s.user_id = d.user_id
    WHERE d.is_current AND (d.username <> s.username OR d.display_name <> s.display_name)
), opened AS (
    SELECT * FROM s
    WHERE user_id IN (SELECT user_id FROM chg)
       OR user_id NOT IN (SELECT user_id FROM dim_users WHERE is_current AND user_id IS NOT NULL)
), users AS (
    SELECT DISTINCT user_id, username, display_name FROM (
        SELECT user_id, username, display_name FROM dim_users
        WHERE is_current AND id NOT IN (SELECT dim_id FROM chg)
        UNION ALL
        SELECT user_id, username, display_name FROM opened)
), p AS (
    SELECT author_id AS uid, count(DISTINCT id) AS n FROM posts GROUP BY author_id
), c AS (
    SELECT author_id AS uid, count(DISTINCT id) AS n FROM comments GROUP BY author_id
), l AS (
    SELECT user_id AS uid, count(DISTINCT id) AS n FROM likes GROUP BY user_id
), t AS (
    SELECT u.user_id, u.username, u.display_name,
           CAST(coalesce(p.n, 0) AS BIGINT) AS total_posts,
           CAST(coalesce(c.n, 0) AS BIGINT) AS total_comments,
           CAST(coalesce(l.n, 0) AS BIGINT) AS total_likes
    FROM users u LEFT JOIN p ON p.uid = u.user_id LEFT JOIN c ON c.uid = u.user_id
    LEFT JOIN l ON l.uid = u.user_id
)
SELECT *, CAST(10 * total_posts + 5 * total_comments + 2 * total_likes AS BIGINT) AS engagement_score,
       TIMESTAMPTZ '2024-05-01 00:00:00+00' AS calculated_at
FROM t
ORDER BY engagement_score DESC, user_id ASC NULLS LAST, username ASC NULLS LAST,
         display_name ASC NULLS LAST
