-- The table after its replacement by batch '1' projected to three columns.
SELECT row_id, med_inc, med_house_val FROM housing_batches WHERE series = '1'
