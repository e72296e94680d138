-- Every delivered row with its validity and the first failed check.
WITH r AS (
  SELECT *, CASE WHEN block_id IS NULL THEN 'null_key'
                 WHEN med_inc IS NULL OR isnan(med_inc) OR house_age IS NULL OR isnan(house_age) OR ave_rooms IS NULL OR isnan(ave_rooms) OR ave_bedrms IS NULL OR isnan(ave_bedrms) OR population IS NULL OR isnan(population) OR ave_occup IS NULL OR isnan(ave_occup) OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) THEN 'missing_feature'
                 WHEN med_house_val IS NULL OR isnan(med_house_val) THEN 'missing_label'
                 WHEN latitude = 0.0 AND longitude = 0.0 THEN 'bad_location' END AS reason
  FROM housing_source
)
SELECT block_id, source_file, delivered_at, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val, reason IS NULL AS valid, reason FROM r
