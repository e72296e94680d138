-- R2 of every pair of versions over the labelled keys both scored in a batch.
WITH pv AS (
  SELECT series, row_id, model_version AS v, avg(pred) AS p
  FROM (SELECT DISTINCT series, row_id, model_version, pred FROM prediction_log WHERE model_version IS NOT NULL)
  GROUP BY 1, 2, 3
),
lab AS (
  SELECT pv.*, b.med_house_val AS y FROM pv JOIN housing_batches b ON b.row_id = pv.row_id AND b.series = pv.series
  WHERE b.med_house_val IS NOT NULL AND NOT isnan(b.med_house_val)
),
pairs AS (
  SELECT a.series, a.v AS version_a, b.v AS version_b, a.y, a.p AS pa, b.p AS pb
  FROM lab a JOIN lab b ON a.series = b.series AND a.row_id = b.row_id AND a.v < b.v
),
g AS (
  SELECT series, version_a, version_b, count(*) AS n_common,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(y) = max(y) THEN CASE WHEN sum((y - pa) * (y - pa)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((y - pa) * (y - pa)) / (var_pop(y) * count(*)) END AS r2_a,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(y) = max(y) THEN CASE WHEN sum((y - pb) * (y - pb)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((y - pb) * (y - pb)) / (var_pop(y) * count(*)) END AS r2_b
  FROM pairs GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN r2_a IS NULL OR r2_b IS NULL THEN NULL ELSE r2_b > r2_a END AS b_better FROM g
