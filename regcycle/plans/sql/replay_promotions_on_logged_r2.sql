-- Champion/challenger replayed on each version's logged holdout R2.
WITH RECURSIVE ev AS (SELECT DISTINCT ON (name, seq) * FROM model_events ORDER BY name, seq), cur AS (
  SELECT name, version,
         arg_max(stage, seq) AS stage, arg_max(ts, seq) AS stage_ts, arg_max(run_id, seq) AS run_id,
         count(*) AS n_events, arg_min(ts, seq) AS first_ts, arg_min(run_id, seq) AS first_run_id
  FROM ev GROUP BY name, version
),
v AS (
  SELECT c.name, c.version, r.metrics.r2 AS score, c.stage AS actual_stage,
         row_number() OVER (PARTITION BY c.name ORDER BY c.version) AS i
  FROM cur c LEFT JOIN training_runs r ON r.run_id = c.first_run_id
),
replay AS (
  SELECT name, version, score, actual_stage, i, true AS promoted, version AS champ, score AS champ_score
  FROM v WHERE i = 1
  UNION ALL
  SELECT v.name, v.version, v.score, v.actual_stage, v.i,
         coalesce(v.score > r.champ_score AND NOT isnan(v.score) AND NOT isnan(r.champ_score), false) AS promoted,
         CASE WHEN coalesce(v.score > r.champ_score AND NOT isnan(v.score) AND NOT isnan(r.champ_score), false) THEN v.version ELSE r.champ END,
         CASE WHEN coalesce(v.score > r.champ_score AND NOT isnan(v.score) AND NOT isnan(r.champ_score), false) THEN v.score ELSE r.champ_score END
  FROM replay r JOIN v ON v.name = r.name AND v.i = r.i + 1
)
SELECT name, version, score, promoted, CAST(champ AS INTEGER) AS champion_after, actual_stage FROM replay
