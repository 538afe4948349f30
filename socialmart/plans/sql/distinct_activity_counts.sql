-- Distinct non-NULL ids per activity table and non-NULL actor.
SELECT 'posts' AS activity, author_id AS actor, count(DISTINCT id) AS n FROM posts
WHERE author_id IS NOT NULL AND id IS NOT NULL GROUP BY author_id
UNION ALL
SELECT 'comments', author_id, count(DISTINCT id) FROM comments
WHERE author_id IS NOT NULL AND id IS NOT NULL GROUP BY author_id
UNION ALL
SELECT 'likes', user_id, count(DISTINCT id) FROM likes
WHERE user_id IS NOT NULL AND id IS NOT NULL GROUP BY user_id
