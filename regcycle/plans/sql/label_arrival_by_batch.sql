WITH keys AS (
  SELECT series, row_id, min(scored_at) AS scored FROM prediction_log GROUP BY series, row_id
), arrivals AS (
  SELECT row_id, min(arrived_at) AS arrived
  FROM label_deliveries WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val) GROUP BY row_id
), lags AS (
  SELECT series, arrived, (epoch_us(arrived) - epoch_us(scored)) / 1e6 AS lag FROM keys LEFT JOIN arrivals USING (row_id)
)
SELECT series, count(*) AS n_keys, count(arrived) AS n_labelled, count(*) FILTER (lag > 0) AS n_after,
       min(lag) AS min_lag, quantile_disc(lag, 0.5) AS median_lag, avg(lag) AS mean_lag, max(lag) AS max_lag,
       CASE WHEN count(arrived) = count(*) THEN max(arrived) END AS complete_at
FROM lags GROUP BY series
