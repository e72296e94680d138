-- Rows cut into batches by the rank of their key, at the default bounds.
WITH p AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM housing_batches)
SELECT row_id, pos, CASE WHEN pos < 6000 THEN '1' WHEN pos < 12000 THEN '2' ELSE '3' END AS batch FROM p
