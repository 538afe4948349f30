-- Distinct current users with distinct post, comment and like ids they gave; 0 when none.
WITH users AS (
    SELECT DISTINCT user_id, username, display_name FROM dim_users WHERE is_current
)
SELECT u.user_id, u.username, u.display_name,
       (SELECT count(DISTINCT p.id) FROM posts p WHERE p.author_id = u.user_id) AS total_posts,
       (SELECT count(DISTINCT c.id) FROM comments c WHERE c.author_id = u.user_id) AS total_comments,
       (SELECT count(DISTINCT l.id) FROM likes l WHERE l.user_id = u.user_id) AS total_likes
FROM users u
