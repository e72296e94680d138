-- Repeats, conflicts, gaps, unregistered versions and production count per name.
WITH w AS (SELECT name, seq, version, stage, run_id, ts, count(*) AS c FROM model_events GROUP BY ALL),
s AS (SELECT name, seq, count(*) AS variants, sum(c) AS r, min(stage) AS stage, arg_min(version, stage) AS version FROM w GROUP BY name, seq),
seqs AS (SELECT name, sum(r) AS n_rows, count(*) AS n_events, sum(variants) AS n_distinct, count(*) FILTER (WHERE variants > 1) AS n_conflicts,
                max(seq) AS max_seq FROM s GROUP BY name),
v AS (SELECT name, version, arg_min(stage, seq) AS first_stage, arg_max(stage, seq) AS last_stage FROM s GROUP BY name, version),
vs AS (SELECT name, count(*) AS n_versions, count(*) FILTER (WHERE first_stage <> 'None') AS n_unregistered,
              count(*) FILTER (WHERE last_stage = 'Production') AS n_production FROM v GROUP BY name)
SELECT name, n_rows, n_events, n_rows - n_distinct AS n_repeated, n_conflicts, max_seq - n_events AS seq_gaps,
       n_versions, n_unregistered, n_production,
       n_conflicts = 0 AND max_seq - n_events = 0 AND n_unregistered = 0 AND n_production <= 1 AS ok
FROM seqs JOIN vs USING (name)
