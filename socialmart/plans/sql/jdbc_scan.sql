-- Every comments row in declared column order.
SELECT id, content, author_id, post_id, created_at FROM comments
