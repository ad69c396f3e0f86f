WITH cur AS (SELECT * FROM osa_extract WHERE batch_id <= 20240430
  QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr ORDER BY batch_id DESC, generated_at DESC) = 1)
SELECT region, CAST(calendar_dt AS DATE) AS calendar_dt, store_nbr, item_nbr, osa_flag, oos_probability, expected_units, lost_sales_amt, alert_type, generated_at, batch_id, strftime(CAST(calendar_dt AS DATE), '%Y%m%d') AS tx_date, '20240430' AS load_date, '20240430' AS load_batch
FROM cur WHERE region IN ('east', 'west', 'central', 'north') AND calendar_dt BETWEEN '2024-03-22' AND '2024-04-28'
