SELECT region, calendar_dt, file_path, batch_id, store_nbr, item_nbr, osa_flag, oos_probability, expected_units,
       lost_sales_amt, alert_type, generated_at, audit_oos
FROM osa_extract WHERE split_part(file_path, '/', -1) LIKE '%-20240429.snappy.parquet'
