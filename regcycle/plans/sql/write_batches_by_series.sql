-- The batch table, as stored and read back.
SELECT row_id, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val, series FROM housing_batches
