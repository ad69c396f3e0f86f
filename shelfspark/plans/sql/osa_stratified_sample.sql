WITH cur AS (SELECT * FROM osa_extract WHERE batch_id <= 20240430
  QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr ORDER BY batch_id DESC, generated_at DESC) = 1)
SELECT region, calendar_dt, store_nbr, item_nbr, osa_flag, oos_probability FROM cur
WHERE ('0x' || substr(md5(region || '|' || calendar_dt || '|' || store_nbr || '|' || item_nbr), 1, 8))::UBIGINT < 429496730
