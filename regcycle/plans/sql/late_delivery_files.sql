-- Files that landed after files with a higher delivery number.
WITH f AS (
  SELECT source_file, min(delivered_at) AS delivered_at,
         CAST(nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), 'delivery_([0-9]+)', 1), '') AS BIGINT) AS delivery_no
  FROM housing_source GROUP BY source_file
)
SELECT a.source_file, a.delivery_no, a.delivered_at, count(*) AS n_overtaking,
       CAST(max(floor((epoch_us(a.delivered_at) - epoch_us(b.delivered_at)) / 1000000)) AS BIGINT) AS max_lag
FROM f a JOIN f b ON b.delivery_no > a.delivery_no AND b.delivered_at < a.delivered_at
WHERE a.delivery_no IS NOT NULL GROUP BY a.source_file, a.delivery_no, a.delivered_at
