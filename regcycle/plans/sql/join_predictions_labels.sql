-- Every log row with the label of its key.
SELECT p.row_id, p.pred, p.series, p.model_version, p.scored_at, b.med_house_val
FROM prediction_log p LEFT JOIN housing_batches b ON b.row_id = p.row_id
