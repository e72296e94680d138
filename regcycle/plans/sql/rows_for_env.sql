-- Rows prod scoring uses for batch '1'.
SELECT row_id, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val FROM housing_batches WHERE series = '1'
