-- Prod appends the batch-'1' predictions twice.
SELECT row_id, pred, series FROM prediction_log WHERE series = '1'
UNION ALL
SELECT row_id, pred, series FROM prediction_log WHERE series = '1'
