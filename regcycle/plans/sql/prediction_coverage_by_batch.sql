-- Scored share of every batch.
WITH sizes AS (SELECT series, count(*) AS n_rows FROM housing_batches GROUP BY series),
m AS (
  SELECT p.series, count(DISTINCT p.row_id) AS n_scored, count(*) AS n_log_rows, min(p.scored_at) AS first_scored_at,
         max(p.scored_at) AS last_scored_at, count(DISTINCT p.model_version) AS n_versions
  FROM prediction_log p JOIN housing_batches b ON b.row_id = p.row_id AND b.series = p.series GROUP BY p.series
)
SELECT s.series, n_rows, coalesce(n_scored, 0) AS n_scored, n_rows - coalesce(n_scored, 0) AS n_unscored,
       coalesce(n_log_rows, 0) AS n_log_rows, first_scored_at, last_scored_at, coalesce(n_versions, 0) AS n_versions
FROM sizes s LEFT JOIN m USING (series)
