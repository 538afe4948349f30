-- Activity summary plus score and run time (2024-05-04), unordered.
WITH users AS (
    SELECT DISTINCT user_id, username, display_name FROM dim_users WHERE is_current
), p AS (
    SELECT author_id AS uid, count(DISTINCT id) AS n FROM posts
    WHERE author_id IS NOT NULL GROUP BY author_id
), c AS (
    SELECT author_id AS uid, count(DISTINCT id) AS n FROM comments
    WHERE author_id IS NOT NULL GROUP BY author_id
), l AS (
    SELECT user_id AS uid, count(DISTINCT id) AS n FROM likes
    WHERE user_id IS NOT NULL GROUP BY user_id
), s AS (
    SELECT u.user_id, u.username, u.display_name,
           CAST(coalesce(p.n, 0) AS BIGINT) AS total_posts,
           CAST(coalesce(c.n, 0) AS BIGINT) AS total_comments,
           CAST(coalesce(l.n, 0) AS BIGINT) AS total_likes
    FROM users u
    LEFT JOIN p ON p.uid = u.user_id
    LEFT JOIN c ON c.uid = u.user_id
    LEFT JOIN l ON l.uid = u.user_id
)
SELECT *, CAST(total_posts * 10 + total_comments * 5 + total_likes * 2 AS BIGINT) AS engagement_score,
       TIMESTAMPTZ '2024-05-04 00:00:00+00' AS calculated_at
FROM s


