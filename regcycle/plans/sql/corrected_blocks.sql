-- Blocks delivered with more than one version of their values.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY delivered_at DESC, source_file DESC, med_inc DESC NULLS LAST, house_age DESC NULLS LAST, ave_rooms DESC NULLS LAST, ave_bedrms DESC NULLS LAST, population DESC NULLS LAST, ave_occup DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, med_house_val DESC NULLS LAST) AS rn_last,
            row_number() OVER (PARTITION BY block_id ORDER BY delivered_at ASC, source_file ASC, med_inc ASC NULLS FIRST, house_age ASC NULLS FIRST, ave_rooms ASC NULLS FIRST, ave_bedrms ASC NULLS FIRST, population ASC NULLS FIRST, ave_occup ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, med_house_val ASC NULLS FIRST) AS rn_first
  FROM housing_source
),
g AS (
  SELECT block_id,
         count(DISTINCT (med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude, med_house_val)) AS n_versions,
         count(DISTINCT source_file) AS n_deliveries, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
         max(med_house_val) FILTER (WHERE rn_first = 1) AS first_label, max(med_house_val) FILTER (WHERE rn_last = 1) AS last_label
  FROM o GROUP BY block_id
)
SELECT *, first_label IS DISTINCT FROM last_label AS label_changed FROM g WHERE n_versions >= 2
