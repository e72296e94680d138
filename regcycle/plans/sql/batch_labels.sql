-- Key and label of batch '1'.
SELECT row_id, med_house_val FROM housing_batches WHERE series = '1'
