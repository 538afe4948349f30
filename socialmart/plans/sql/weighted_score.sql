-- Weighted score 10/5/2 of distinct posts, comments and likes per distinct current user.
WITH users AS (
    SELECT DISTINCT user_id, username, display_name FROM dim_users WHERE is_current
)
SELECT u.user_id, u.username, u.display_name,
       CAST(10 * (SELECT count(DISTINCT p.id) FROM posts p WHERE p.author_id = u.user_id)
          + 5 * (SELECT count(DISTINCT c.id) FROM comments c WHERE c.author_id = u.user_id)
          + 2 * (SELECT count(DISTINCT l.id) FROM likes l WHERE l.user_id = u.user_id)
            AS BIGINT) AS engagement_score
FROM users u
