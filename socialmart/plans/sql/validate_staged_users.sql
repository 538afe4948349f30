-- Distinct offending staged rows of every extract: NULL ids, ids with conflicting values.
WITH r AS (
    SELECT DISTINCT as_of, id, username, display_name, created_at FROM user_snapshots
), c AS (
    SELECT as_of, id FROM r WHERE id IS NOT NULL GROUP BY as_of, id HAVING count(*) > 1
)
SELECT r.*, 'conflicting_values' AS reason FROM r JOIN c ON c.as_of = r.as_of AND c.id = r.id
UNION ALL
SELECT r.*, 'null_id' FROM r WHERE r.id IS NULL
