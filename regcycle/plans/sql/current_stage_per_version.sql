-- Current stage of every model version from the event log.
WITH ev AS (SELECT DISTINCT ON (name, seq) * FROM model_events ORDER BY name, seq), cur AS (
  SELECT name, version,
         arg_max(stage, seq) AS stage, arg_max(ts, seq) AS stage_ts, arg_max(run_id, seq) AS run_id,
         count(*) AS n_events, arg_min(ts, seq) AS first_ts, arg_min(run_id, seq) AS first_run_id
  FROM ev GROUP BY name, version
)
SELECT name, version, stage, stage_ts, run_id, n_events FROM cur
