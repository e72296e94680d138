-- Keys of batch '1' tagged with the batch id.
SELECT row_id, '1' AS series FROM housing_batches WHERE series = '1'
