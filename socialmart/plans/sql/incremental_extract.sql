-- Likes above the median id, with the largest id extracted as the new mark.
WITH m AS (SELECT median(id) AS mark FROM likes)
SELECT l.id, l.user_id, l.post_id, l.created_at,
       CAST((SELECT max(id) FROM likes WHERE id > (SELECT mark FROM m)) AS BIGINT) AS new_mark
FROM likes l WHERE l.id > (SELECT mark FROM m)
