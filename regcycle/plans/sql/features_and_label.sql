-- Features then label of batch '1'.
SELECT med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val FROM housing_batches WHERE series = '1'
