-- Every likes row, whatever the split.
SELECT id, user_id, post_id, created_at FROM likes
