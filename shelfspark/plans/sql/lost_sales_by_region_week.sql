WITH cur AS (SELECT * FROM osa_extract WHERE batch_id <= 20240430
  QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr ORDER BY batch_id DESC, generated_at DESC) = 1),
w AS (SELECT *, CAST(calendar_dt AS DATE) - CAST((dayofweek(CAST(calendar_dt AS DATE)) + 1) % 7 AS INTEGER) AS week_start FROM cur)
SELECT region, week_start, count(*) FILTER (WHERE osa_flag = 1) AS flagged, sum(lost_sales_amt) AS lost_sales,
       count(DISTINCT CASE WHEN osa_flag = 1 THEN store_nbr END) AS stores
FROM w GROUP BY ALL
