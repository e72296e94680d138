-- Distinct whole delivered rows with their counts.
SELECT block_id, source_file, delivered_at, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val, count(*) AS n FROM housing_source GROUP BY ALL
