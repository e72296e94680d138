-- Labelled share of every batch and whether all its scored rows have labels.
WITH s AS (SELECT DISTINCT row_id, series FROM prediction_log),
r AS (
  SELECT coalesce(b.series, s.series) AS series, b.row_id IS NOT NULL AS stored,
         coalesce(b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val), false) AS lab, s.row_id IS NOT NULL AS scored
  FROM housing_batches b FULL JOIN s ON s.row_id = b.row_id AND s.series = b.series
),
g AS (
  SELECT series, count(*) FILTER (WHERE stored) AS n_rows, count(*) FILTER (WHERE lab) AS n_labelled, count(*) FILTER (WHERE scored) AS n_scored,
         count(*) FILTER (WHERE scored AND NOT lab) AS n_scored_unlabelled
  FROM r GROUP BY series
)
SELECT series, n_rows, n_labelled, n_labelled / nullif(n_rows, 0) AS labelled_share, n_scored, n_scored_unlabelled,
       n_scored > 0 AND n_scored_unlabelled = 0 AS monitorable
FROM g
