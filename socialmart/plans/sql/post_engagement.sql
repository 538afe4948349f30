-- Distinct likes and comments received by each existing post (first stored copy's author).
WITH p AS (
    SELECT id AS post_id,
           arg_min(author_id, (created_at IS NULL, created_at, author_id IS NULL, author_id)) AS author_id,
           min(created_at) AS created_at
    FROM posts WHERE id IS NOT NULL GROUP BY id
)
SELECT p.post_id, p.author_id, p.created_at,
       (SELECT count(DISTINCT l.id) FROM likes l WHERE l.post_id = p.post_id) AS likes,
       (SELECT count(DISTINCT c.id) FROM comments c WHERE c.post_id = p.post_id) AS comments
FROM p
