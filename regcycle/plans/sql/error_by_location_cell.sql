-- Accuracy of kept, labelled predictions per one-degree map cell.
WITH kept AS (SELECT DISTINCT row_id, pred, series FROM prediction_log),
p AS (
  SELECT CAST(floor(b.latitude) AS INTEGER) AS lat_cell, CAST(floor(b.longitude) AS INTEGER) AS lon_cell,
         b.med_house_val AS y, k.pred
  FROM kept k JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
  WHERE b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val)
)
SELECT lat_cell, lon_cell, count(*) AS n, avg(abs(y - pred)) AS mae, avg(pred - y) AS mean_error,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(y) = max(y) THEN CASE WHEN avg((y - pred) * (y - pred)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((y - pred) * (y - pred)) / var_pop(y) END AS r2
FROM p GROUP BY lat_cell, lon_cell
