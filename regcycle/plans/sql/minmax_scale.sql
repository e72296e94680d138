-- Every row scaled with the ranges of batch '1'.
SELECT (med_inc - (SELECT min(med_inc) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(med_inc) FROM housing_batches WHERE series = '1') = (SELECT min(med_inc) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(med_inc) FROM housing_batches WHERE series = '1') - (SELECT min(med_inc) FROM housing_batches WHERE series = '1') END AS med_inc,
       (house_age - (SELECT min(house_age) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(house_age) FROM housing_batches WHERE series = '1') = (SELECT min(house_age) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(house_age) FROM housing_batches WHERE series = '1') - (SELECT min(house_age) FROM housing_batches WHERE series = '1') END AS house_age,
       (ave_rooms - (SELECT min(ave_rooms) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(ave_rooms) FROM housing_batches WHERE series = '1') = (SELECT min(ave_rooms) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(ave_rooms) FROM housing_batches WHERE series = '1') - (SELECT min(ave_rooms) FROM housing_batches WHERE series = '1') END AS ave_rooms,
       (ave_bedrms - (SELECT min(ave_bedrms) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(ave_bedrms) FROM housing_batches WHERE series = '1') = (SELECT min(ave_bedrms) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(ave_bedrms) FROM housing_batches WHERE series = '1') - (SELECT min(ave_bedrms) FROM housing_batches WHERE series = '1') END AS ave_bedrms,
       (population - (SELECT min(population) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(population) FROM housing_batches WHERE series = '1') = (SELECT min(population) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(population) FROM housing_batches WHERE series = '1') - (SELECT min(population) FROM housing_batches WHERE series = '1') END AS population,
       (ave_occup - (SELECT min(ave_occup) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(ave_occup) FROM housing_batches WHERE series = '1') = (SELECT min(ave_occup) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(ave_occup) FROM housing_batches WHERE series = '1') - (SELECT min(ave_occup) FROM housing_batches WHERE series = '1') END AS ave_occup,
       (latitude - (SELECT min(latitude) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(latitude) FROM housing_batches WHERE series = '1') = (SELECT min(latitude) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(latitude) FROM housing_batches WHERE series = '1') - (SELECT min(latitude) FROM housing_batches WHERE series = '1') END AS latitude,
       (longitude - (SELECT min(longitude) FROM housing_batches WHERE series = '1')) / CASE WHEN (SELECT max(longitude) FROM housing_batches WHERE series = '1') = (SELECT min(longitude) FROM housing_batches WHERE series = '1') THEN 1.0 ELSE (SELECT max(longitude) FROM housing_batches WHERE series = '1') - (SELECT min(longitude) FROM housing_batches WHERE series = '1') END AS longitude,
       row_id, med_house_val, series
FROM housing_batches
