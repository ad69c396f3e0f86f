WITH cur AS (SELECT * FROM osa_extract WHERE batch_id <= 20240430
  QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr ORDER BY batch_id DESC, generated_at DESC) = 1)
SELECT DISTINCT 'daily' AS feed_type, file_path AS source_file, CAST(calendar_dt AS DATE) AS file_date, region,
       DATE '2024-04-30' AS process_date
FROM cur WHERE region IN ('east', 'west', 'central', 'north') AND calendar_dt BETWEEN '2024-03-22' AND '2024-04-28'
