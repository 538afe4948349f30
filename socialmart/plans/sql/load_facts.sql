-- The stored posts after one full load into an empty store.
SELECT id, content, author_id, created_at FROM posts
