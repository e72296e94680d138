-- Stored predictions per UTC day and batch.
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS day, series, count(*) AS n_rows, count(DISTINCT row_id) AS n_keys,
       count(DISTINCT model_version) AS n_versions, min(scored_at) AS first_at, max(scored_at) AS last_at
FROM prediction_log GROUP BY 1, 2
