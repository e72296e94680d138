-- The ten largest absolute errors of kept, labelled predictions per batch.
WITH kept AS (SELECT DISTINCT row_id, pred, series FROM prediction_log),
res AS (
  SELECT k.series, k.row_id, k.pred, b.med_house_val, abs(k.pred - b.med_house_val) AS abs_error
  FROM kept k JOIN housing_batches b ON b.row_id = k.row_id AND b.series = k.series
  WHERE b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series ORDER BY abs_error DESC, row_id, pred) AS INTEGER) AS rank FROM res
)
SELECT series, rank, row_id, pred, med_house_val, abs_error FROM ranked WHERE rank <= 10
