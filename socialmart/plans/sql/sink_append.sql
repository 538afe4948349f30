-- The posts appended twice to an empty table.
SELECT id, content, author_id, created_at FROM posts
UNION ALL
SELECT id, content, author_id, created_at FROM posts
