-- Activity rows no current or past user can own, with the first reason that applies.
WITH t AS (
    SELECT 'posts' AS source, id, author_id AS actor, created_at FROM posts
    UNION ALL SELECT 'comments', id, author_id, created_at FROM comments
    UNION ALL SELECT 'likes', id, user_id, created_at FROM likes
)
SELECT source, id, actor, created_at,
       CASE WHEN id IS NULL THEN 'null_id' WHEN actor IS NULL THEN 'null_actor'
            ELSE 'unknown_actor' END AS reason
FROM t
WHERE id IS NULL OR actor IS NULL
   OR actor NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)
