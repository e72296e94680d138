-- Each distinct whole log row once.
SELECT DISTINCT row_id, pred, series, model_version, scored_at FROM prediction_log
