-- Settings and logged errors of every version now in production.
WITH ev AS (SELECT DISTINCT ON (name, seq) * FROM model_events ORDER BY name, seq), cur AS (
  SELECT name, version,
         arg_max(stage, seq) AS stage, arg_max(ts, seq) AS stage_ts, arg_max(run_id, seq) AS run_id,
         count(*) AS n_events, arg_min(ts, seq) AS first_ts, arg_min(run_id, seq) AS first_run_id
  FROM ev GROUP BY name, version
)
SELECT c.name, c.version, c.run_id, r.experiment, r.params.criterion AS criterion, r.params.max_depth AS max_depth,
       r.params.max_features AS max_features, r.params.n_estimators AS n_estimators, r.metrics.r2 AS r2,
       r.metrics.mae AS mae, r.metrics.loss AS loss, c.stage_ts AS since
FROM cur c LEFT JOIN training_runs r ON r.run_id = c.run_id WHERE c.stage = 'Production'
