-- Range of every feature over batch '1'.
SELECT 'med_inc' AS feature, min(med_inc) AS min, max(med_inc) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'house_age' AS feature, min(house_age) AS min, max(house_age) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'ave_rooms' AS feature, min(ave_rooms) AS min, max(ave_rooms) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'ave_bedrms' AS feature, min(ave_bedrms) AS min, max(ave_bedrms) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'population' AS feature, min(population) AS min, max(population) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'ave_occup' AS feature, min(ave_occup) AS min, max(ave_occup) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'latitude' AS feature, min(latitude) AS min, max(latitude) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
UNION ALL
SELECT 'longitude' AS feature, min(longitude) AS min, max(longitude) AS max, count(*) AS n FROM housing_batches WHERE series = '1'
