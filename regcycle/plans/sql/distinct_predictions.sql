-- Distinct (row_id, pred, series) of the log with the number of rows carrying each.
SELECT row_id, pred, series, count(*) AS n FROM prediction_log GROUP BY row_id, pred, series
