-- Pairs of posts with two or more common likers who make up a fifth of all their likers.
WITH audience AS (
    SELECT DISTINCT post_id, user_id FROM likes WHERE post_id IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
    SELECT post_id, count(*) AS users FROM audience GROUP BY post_id
), pairs AS (
    SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) AS common
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.post_id < b.post_id
    GROUP BY a.post_id, b.post_id
)
SELECT post_a, post_b, common, common / (a.users + b.users - common) AS overlap
FROM pairs JOIN sizes a ON a.post_id = post_a JOIN sizes b ON b.post_id = post_b
WHERE common >= 2 AND common / (a.users + b.users - common) >= 0.2
