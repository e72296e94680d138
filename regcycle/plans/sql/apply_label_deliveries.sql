WITH delivered AS (
  SELECT row_id, arg_max(med_house_val, (arrived_at, med_house_val)) AS val
  FROM label_deliveries WHERE med_house_val IS NOT NULL AND NOT isnan(med_house_val) GROUP BY row_id
)
SELECT b.* REPLACE (coalesce(d.val, b.med_house_val) AS med_house_val),
       CASE WHEN d.val IS NULL OR d.val = b.med_house_val THEN 'unchanged'
            WHEN b.med_house_val IS NULL OR isnan(b.med_house_val) THEN 'filled'
            ELSE 'corrected' END AS status
FROM housing_batches b LEFT JOIN delivered d ON b.row_id = d.row_id
