-- Profile of every feature and the label per batch.
SELECT series, 'med_inc' AS "column", count(*) AS n,
       count(*) FILTER (WHERE med_inc IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(med_inc)) AS n_nan,
       min(med_inc) FILTER (WHERE med_inc IS NOT NULL AND NOT isnan(med_inc)) AS min, max(med_inc) FILTER (WHERE med_inc IS NOT NULL AND NOT isnan(med_inc)) AS max,
       avg(med_inc) FILTER (WHERE med_inc IS NOT NULL AND NOT isnan(med_inc)) AS mean, stddev_pop(med_inc) FILTER (WHERE med_inc IS NOT NULL AND NOT isnan(med_inc)) AS std,
       CAST(count(*) FILTER (WHERE med_inc IS NOT NULL AND NOT isnan(med_inc) AND med_inc >= 15.0001) AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'house_age' AS "column", count(*) AS n,
       count(*) FILTER (WHERE house_age IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(house_age)) AS n_nan,
       min(house_age) FILTER (WHERE house_age IS NOT NULL AND NOT isnan(house_age)) AS min, max(house_age) FILTER (WHERE house_age IS NOT NULL AND NOT isnan(house_age)) AS max,
       avg(house_age) FILTER (WHERE house_age IS NOT NULL AND NOT isnan(house_age)) AS mean, stddev_pop(house_age) FILTER (WHERE house_age IS NOT NULL AND NOT isnan(house_age)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'ave_rooms' AS "column", count(*) AS n,
       count(*) FILTER (WHERE ave_rooms IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(ave_rooms)) AS n_nan,
       min(ave_rooms) FILTER (WHERE ave_rooms IS NOT NULL AND NOT isnan(ave_rooms)) AS min, max(ave_rooms) FILTER (WHERE ave_rooms IS NOT NULL AND NOT isnan(ave_rooms)) AS max,
       avg(ave_rooms) FILTER (WHERE ave_rooms IS NOT NULL AND NOT isnan(ave_rooms)) AS mean, stddev_pop(ave_rooms) FILTER (WHERE ave_rooms IS NOT NULL AND NOT isnan(ave_rooms)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'ave_bedrms' AS "column", count(*) AS n,
       count(*) FILTER (WHERE ave_bedrms IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(ave_bedrms)) AS n_nan,
       min(ave_bedrms) FILTER (WHERE ave_bedrms IS NOT NULL AND NOT isnan(ave_bedrms)) AS min, max(ave_bedrms) FILTER (WHERE ave_bedrms IS NOT NULL AND NOT isnan(ave_bedrms)) AS max,
       avg(ave_bedrms) FILTER (WHERE ave_bedrms IS NOT NULL AND NOT isnan(ave_bedrms)) AS mean, stddev_pop(ave_bedrms) FILTER (WHERE ave_bedrms IS NOT NULL AND NOT isnan(ave_bedrms)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'population' AS "column", count(*) AS n,
       count(*) FILTER (WHERE population IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(population)) AS n_nan,
       min(population) FILTER (WHERE population IS NOT NULL AND NOT isnan(population)) AS min, max(population) FILTER (WHERE population IS NOT NULL AND NOT isnan(population)) AS max,
       avg(population) FILTER (WHERE population IS NOT NULL AND NOT isnan(population)) AS mean, stddev_pop(population) FILTER (WHERE population IS NOT NULL AND NOT isnan(population)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'ave_occup' AS "column", count(*) AS n,
       count(*) FILTER (WHERE ave_occup IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(ave_occup)) AS n_nan,
       min(ave_occup) FILTER (WHERE ave_occup IS NOT NULL AND NOT isnan(ave_occup)) AS min, max(ave_occup) FILTER (WHERE ave_occup IS NOT NULL AND NOT isnan(ave_occup)) AS max,
       avg(ave_occup) FILTER (WHERE ave_occup IS NOT NULL AND NOT isnan(ave_occup)) AS mean, stddev_pop(ave_occup) FILTER (WHERE ave_occup IS NOT NULL AND NOT isnan(ave_occup)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'latitude' AS "column", count(*) AS n,
       count(*) FILTER (WHERE latitude IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(latitude)) AS n_nan,
       min(latitude) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS min, max(latitude) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS max,
       avg(latitude) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS mean, stddev_pop(latitude) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'longitude' AS "column", count(*) AS n,
       count(*) FILTER (WHERE longitude IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(longitude)) AS n_nan,
       min(longitude) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS min, max(longitude) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS max,
       avg(longitude) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS mean, stddev_pop(longitude) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS std,
       CAST(0 AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
UNION ALL
SELECT series, 'med_house_val' AS "column", count(*) AS n,
       count(*) FILTER (WHERE med_house_val IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(med_house_val)) AS n_nan,
       min(med_house_val) FILTER (WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val)) AS min, max(med_house_val) FILTER (WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val)) AS max,
       avg(med_house_val) FILTER (WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val)) AS mean, stddev_pop(med_house_val) FILTER (WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val)) AS std,
       CAST(count(*) FILTER (WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val) AND med_house_val >= 5.00001) AS BIGINT) AS n_at_cap
FROM housing_batches GROUP BY series
