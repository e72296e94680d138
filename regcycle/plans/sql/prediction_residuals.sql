-- Residual of every kept, labelled prediction.
WITH kept AS (SELECT DISTINCT row_id, pred, series FROM prediction_log)
SELECT k.row_id, k.series, k.pred, b.med_house_val,
       k.pred - b.med_house_val AS error, abs(k.pred - b.med_house_val) AS abs_error,
       b.med_house_val >= 5.00001 AS censored
FROM kept k JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
WHERE b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val)
