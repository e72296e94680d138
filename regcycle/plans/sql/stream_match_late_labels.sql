-- Every distinct prediction with the latest valid label of its key.
WITH latest AS (
    SELECT row_id, med_house_val, arrived_at
    FROM label_deliveries
    WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at DESC, med_house_val DESC) = 1
)
SELECT row_id, series, pred, med_house_val, arrived_at, pred - med_house_val AS error
FROM (SELECT DISTINCT row_id, series, pred FROM prediction_log)
JOIN latest USING (row_id)
