-- Best finished run by holdout R2 per experiment.
WITH c AS (SELECT * FROM training_runs WHERE status = 'FINISHED' AND metrics.r2 IS NOT NULL AND NOT isnan(metrics.r2)),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY metrics.r2 DESC, started_at, run_id) AS rn,
             count(*) OVER (PARTITION BY experiment) AS n_runs FROM c)
SELECT experiment, run_id, metrics.r2 AS r2, metrics.mae AS mae, metrics.mse AS mse, params.max_depth AS max_depth,
       params.n_estimators AS n_estimators, n_runs FROM r WHERE rn = 1
