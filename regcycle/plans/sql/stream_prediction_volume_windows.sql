-- Hourly row and key counts per batch.
SELECT date_trunc('hour', timezone('UTC', scored_at)) AS window_start, series, count(*) AS n_rows, count(DISTINCT row_id) AS n_keys
FROM prediction_log GROUP BY 1, 2
