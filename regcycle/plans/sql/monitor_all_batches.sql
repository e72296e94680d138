-- Per-batch monitoring of kept predictions with the counts behind it.
WITH kept AS (
  SELECT row_id, pred, series, count(*) AS c FROM prediction_log GROUP BY row_id, pred, series
),
paired AS (
  SELECT k.row_id, k.pred, k.series, k.c, b.med_house_val AS y,
         coalesce(b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val), false) AS lab
  FROM kept k LEFT JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
)
SELECT series,
       sum(c) AS n_log,
       count(*) AS n_kept,
       count(*) FILTER (WHERE NOT lab) AS n_unlabelled,
       CASE WHEN count(*) FILTER (WHERE NOT lab) > 0 OR count(*) FILTER (WHERE lab) = 0 THEN NULL
            ELSE avg(abs(y - pred)) FILTER (WHERE lab) END AS mae,
       CASE WHEN count(*) FILTER (WHERE NOT lab) > 0 OR count(*) FILTER (WHERE lab) = 0 THEN NULL
            ELSE avg((y - pred) * (y - pred)) FILTER (WHERE lab) END AS mse,
       CASE WHEN count(*) FILTER (WHERE NOT lab) > 0 THEN NULL ELSE CASE WHEN count(*) FILTER (WHERE lab) < 2 THEN NULL
            WHEN min(y) FILTER (WHERE lab) = max(y) FILTER (WHERE lab)
              THEN CASE WHEN avg((y - pred) * (y - pred)) FILTER (WHERE lab) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((y - pred) * (y - pred)) FILTER (WHERE lab) / var_pop(y) FILTER (WHERE lab) END END AS r2
FROM paired GROUP BY series
