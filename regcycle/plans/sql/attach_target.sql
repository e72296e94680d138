-- Features and target aligned on the key, keeping keys missing either side.
SELECT coalesce(f.row_id, t.row_id) AS row_id, f.med_inc, f.house_age, f.ave_rooms, f.ave_bedrms, f.population, f.ave_occup,
       f.latitude, f.longitude, t.med_house_val
FROM housing_batches f FULL JOIN (SELECT row_id, med_house_val FROM housing_batches WHERE med_house_val IS NOT NULL) t ON t.row_id = f.row_id
