-- Exact repeats in the prediction log per batch.
WITH w AS (SELECT row_id, pred, series, model_version, scored_at, count(*) AS c FROM prediction_log GROUP BY ALL)
SELECT series, sum(c) AS n_rows, count(*) AS n_distinct_rows, sum(c) - count(*) AS n_repeats,
       count(*) FILTER (WHERE c > 1) AS n_repeated_groups
FROM w GROUP BY series
