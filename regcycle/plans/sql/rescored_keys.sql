-- Keys of a batch with more than one distinct stored prediction.
SELECT series, row_id, count(DISTINCT pred) AS n_preds, min(pred) AS min_pred, max(pred) AS max_pred,
       max(pred) - min(pred) AS spread, count(DISTINCT model_version) AS n_versions
FROM prediction_log GROUP BY series, row_id HAVING count(DISTINCT pred) > 1
