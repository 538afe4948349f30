-- All scored users with their 1-based position in total engagement order.
WITH users AS (
    SELECT DISTINCT user_id, username, display_name FROM dim_users WHERE is_current
), scored AS (
    SELECT u.user_id, u.username, u.display_name,
           CAST(10 * (SELECT count(DISTINCT p.id) FROM posts p WHERE p.author_id = u.user_id)
              + 5 * (SELECT count(DISTINCT c.id) FROM comments c WHERE c.author_id = u.user_id)
              + 2 * (SELECT count(DISTINCT l.id) FROM likes l WHERE l.user_id = u.user_id)
                AS BIGINT) AS engagement_score
    FROM users u
)
SELECT CAST(row_number() OVER (ORDER BY engagement_score DESC, user_id ASC NULLS LAST,
                                  username ASC NULLS LAST, display_name ASC NULLS LAST) AS BIGINT) AS rank,
       user_id, username, display_name, engagement_score
FROM scored
ORDER BY rank
