-- mae of kept predictions per batch; NULL when a kept prediction lacks a label.
WITH kept AS (
  SELECT row_id, pred, series, count(*) AS c FROM prediction_log GROUP BY row_id, pred, series
),
paired AS (
  SELECT k.row_id, k.pred, k.series, k.c, b.med_house_val AS y,
         coalesce(b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val), false) AS lab
  FROM kept k LEFT JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
)
SELECT series,
       count(*) FILTER (WHERE lab) AS n,
       count(*) FILTER (WHERE NOT lab) AS n_unlabelled,
       CASE WHEN count(*) FILTER (WHERE NOT lab) > 0 OR count(*) FILTER (WHERE lab) = 0 THEN NULL
            ELSE avg(abs(y - pred)) FILTER (WHERE lab) END AS mae
FROM paired GROUP BY series
