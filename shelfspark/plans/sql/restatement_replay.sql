WITH d AS (SELECT DISTINCT region, calendar_dt, store_nbr, item_nbr, osa_flag, oos_probability, expected_units, lost_sales_amt, alert_type, generated_at, batch_id FROM osa_extract),
m AS (SELECT calendar_dt, max(batch_id) AS b FROM d GROUP BY calendar_dt)
SELECT region, CAST(calendar_dt AS DATE) AS calendar_dt, store_nbr, item_nbr, osa_flag, oos_probability, expected_units, lost_sales_amt, alert_type, generated_at, batch_id FROM d JOIN m USING (calendar_dt) WHERE batch_id = b
