-- Distinct whole rows of the stored posts.
SELECT DISTINCT id, content, author_id, created_at FROM posts
