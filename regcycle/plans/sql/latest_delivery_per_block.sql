-- Current state of each block: its last row in delivery order.
SELECT block_id, source_file, delivered_at, med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val FROM (SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY delivered_at DESC, source_file DESC, med_inc DESC NULLS LAST, house_age DESC NULLS LAST, ave_rooms DESC NULLS LAST, ave_bedrms DESC NULLS LAST, population DESC NULLS LAST, ave_occup DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, med_house_val DESC NULLS LAST) AS rn FROM housing_source) WHERE rn = 1
