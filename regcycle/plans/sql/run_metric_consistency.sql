-- Finished runs whose metrics are missing or contradict each other.
WITH f AS (
  SELECT run_id, experiment, metrics IS NOT NULL AS has_metrics, metrics.training_r2 IS NOT NULL AS has_training,
         coalesce(isnan(metrics.r2), false) AS r2_is_nan,
         CASE WHEN metrics IS NULL THEN NULL
              ELSE coalesce((isnan(metrics.r2) AND isnan(metrics.loss)) OR abs(metrics.loss + metrics.r2) <= 1e-12, false) END AS loss_ok,
         CASE WHEN metrics.mae IS NULL OR metrics.mse IS NULL THEN NULL ELSE metrics.mse >= metrics.mae * metrics.mae - 1e-12 END AS mse_ok
  FROM training_runs WHERE status = 'FINISHED'
)
SELECT *, has_metrics AND NOT r2_is_nan AND coalesce(loss_ok, false) AND coalesce(mse_ok, false) AS ok FROM f
