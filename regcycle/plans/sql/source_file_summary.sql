-- One quality line per delivery file.
WITH w AS (SELECT block_id, source_file, delivered_at, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val, count(*) AS c FROM housing_source GROUP BY ALL)
SELECT source_file, min(delivered_at) AS delivered_at, sum(c) AS n_rows, count(DISTINCT block_id) AS n_blocks,
       sum(c) - count(*) AS n_repeats, coalesce(sum(c) FILTER (WHERE (block_id IS NULL OR med_inc IS NULL OR isnan(med_inc) OR house_age IS NULL OR isnan(house_age) OR ave_rooms IS NULL OR isnan(ave_rooms) OR ave_bedrms IS NULL OR isnan(ave_bedrms) OR population IS NULL OR isnan(population) OR ave_occup IS NULL OR isnan(ave_occup) OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR med_house_val IS NULL OR isnan(med_house_val) OR (latitude = 0.0 AND longitude = 0.0))), 0) AS n_invalid,
       coalesce(sum(c) FILTER (WHERE med_house_val IS NULL), 0) AS n_null_label
FROM w GROUP BY source_file
