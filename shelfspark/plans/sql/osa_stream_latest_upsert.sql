SELECT region, calendar_dt, file_path, batch_id, store_nbr, item_nbr, osa_flag, oos_probability, expected_units,
       lost_sales_amt, alert_type, generated_at, audit_oos
FROM osa_extract
QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr ORDER BY batch_id DESC, generated_at DESC,
  file_path DESC NULLS LAST, osa_flag DESC NULLS LAST, oos_probability DESC NULLS LAST, expected_units DESC NULLS LAST,
  lost_sales_amt DESC NULLS LAST, alert_type DESC NULLS LAST, audit_oos DESC NULLS LAST) = 1
