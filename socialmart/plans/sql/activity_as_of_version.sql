-- Each distinct post with the author's version valid at its creation time.
WITH k AS (
    SELECT DISTINCT id AS post_id, author_id, created_at FROM posts
    WHERE id IS NOT NULL AND author_id IS NOT NULL AND created_at IS NOT NULL
), m AS (
    SELECT k.*, d.id AS version_id, d.username, d.display_name,
           row_number() OVER (PARTITION BY k.post_id, k.author_id, k.created_at
                              ORDER BY d.from_date DESC NULLS LAST, d.id ASC NULLS LAST) AS rn
    FROM k LEFT JOIN dim_users d
      ON d.user_id = k.author_id AND d.from_date <= k.created_at
     AND (d.to_date IS NULL OR k.created_at < d.to_date)
)
SELECT post_id, author_id, created_at, version_id, username, display_name FROM m WHERE rn = 1
