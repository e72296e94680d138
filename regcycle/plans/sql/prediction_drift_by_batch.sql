-- Distribution of kept predictions against labels, per batch.
WITH kept AS (SELECT DISTINCT row_id, pred, series FROM prediction_log),
pr AS (SELECT series, count(*) AS n_pred, avg(pred) AS mean_pred, stddev_pop(pred) AS std_pred,
              min(pred) AS min_pred, max(pred) AS max_pred FROM kept GROUP BY series),
lb AS (SELECT series, count(med_house_val) FILTER (WHERE NOT isnan(med_house_val)) AS n_label,
              avg(med_house_val) FILTER (WHERE NOT isnan(med_house_val)) AS mean_label,
              stddev_pop(med_house_val) FILTER (WHERE NOT isnan(med_house_val)) AS std_label
       FROM housing_batches GROUP BY series)
SELECT pr.series, n_pred, mean_pred, std_pred, min_pred, max_pred, coalesce(n_label, 0) AS n_label,
       mean_label, std_label, mean_pred - mean_label AS bias
FROM pr LEFT JOIN lb USING (series)
