-- Per batch and scoring day, monitoring recomputed over the kept predictions stored up to that day.
WITH kept AS (
  SELECT row_id, pred, series, min(CAST(timezone('UTC', scored_at) AS DATE)) AS first_day
  FROM prediction_log GROUP BY row_id, pred, series
),
days AS (SELECT DISTINCT series, first_day AS day FROM kept),
upto AS (
  SELECT d.series, d.day, k.row_id, k.pred, b.med_house_val AS y,
         coalesce(b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val), false) AS lab
  FROM days d
  JOIN kept k ON k.series = d.series AND k.first_day <= d.day
  LEFT JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
),
m AS (
  SELECT series, day, count(*) AS n_kept, count(*) FILTER (WHERE NOT lab) AS n_unlabelled,
         count(*) FILTER (WHERE lab) AS n,
         avg(abs(y - pred)) FILTER (WHERE lab) AS mae_all,
         avg((y - pred) * (y - pred)) FILTER (WHERE lab) AS mse_all,
         var_pop(y) FILTER (WHERE lab) AS v, min(y) FILTER (WHERE lab) AS lo, max(y) FILTER (WHERE lab) AS hi
  FROM upto GROUP BY series, day
),
r AS (
  SELECT series, day, n_kept, n_unlabelled,
         CASE WHEN n_unlabelled = 0 AND n > 0 THEN mae_all END AS mae,
         CASE WHEN n_unlabelled = 0 AND n > 0 THEN mse_all END AS mse,
         CASE WHEN n_unlabelled > 0 OR n < 2 THEN NULL
              WHEN lo = hi THEN CASE WHEN mse_all = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - mse_all / v END AS r2
  FROM m
)
SELECT *, r2 - lag(r2) OVER (PARTITION BY series ORDER BY day) AS r2_change FROM r
