-- MAE, MSE, R2 and loss per (batch, model version) over labelled kept predictions.
WITH kept AS (
  SELECT DISTINCT row_id, pred, series, model_version FROM prediction_log
),
paired AS (
  SELECT k.*, b.med_house_val AS y,
         coalesce(b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val), false) AS lab
  FROM kept k LEFT JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
)
SELECT series, model_version,
       count(*) FILTER (WHERE lab) AS n,
       count(*) FILTER (WHERE NOT lab) AS n_unlabelled,
       avg(abs(y - pred)) FILTER (WHERE lab) AS mae,
       avg((y - pred) * (y - pred)) FILTER (WHERE lab) AS mse,
       CASE WHEN count(*) FILTER (WHERE lab) < 2 THEN NULL
            WHEN min(y) FILTER (WHERE lab) = max(y) FILTER (WHERE lab)
              THEN CASE WHEN avg((y - pred) * (y - pred)) FILTER (WHERE lab) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((y - pred) * (y - pred)) FILTER (WHERE lab) / var_pop(y) FILTER (WHERE lab) END AS r2,
       -(CASE WHEN count(*) FILTER (WHERE lab) < 2 THEN NULL
            WHEN min(y) FILTER (WHERE lab) = max(y) FILTER (WHERE lab)
              THEN CASE WHEN avg((y - pred) * (y - pred)) FILTER (WHERE lab) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((y - pred) * (y - pred)) FILTER (WHERE lab) / var_pop(y) FILTER (WHERE lab) END) AS loss
FROM paired GROUP BY series, model_version
