-- loss = -r2 of finished runs with metrics.
SELECT run_id, metrics.r2 AS r2, -metrics.r2 AS loss FROM training_runs WHERE status = 'FINISHED' AND metrics IS NOT NULL
