-- Likes streamed into an empty store: one row per distinct whole source row.
SELECT DISTINCT id, user_id, post_id, created_at FROM likes
