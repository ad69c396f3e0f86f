WITH amounts AS (
  SELECT *, CASE WHEN isfinite(lost_sales_amt) THEN CAST(round(lost_sales_amt, 2) AS DECIMAL(18,2)) ELSE 0 END AS amount
  FROM osa_extract WHERE batch_id <= 20240430 AND calendar_dt BETWEEN '2024-04-22' AND '2024-04-28'
),
cur AS (
  SELECT * FROM amounts
  QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr
                             ORDER BY batch_id DESC, generated_at DESC, amount DESC) = 1
),
sums AS (
  SELECT region, store_nbr, item_nbr, CAST(sum(amount) AS DECIMAL(18,2)) AS lost_sales, count(*) FILTER (WHERE amount > 0) AS loss_days
  FROM cur GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY lost_sales DESC, region, store_nbr, item_nbr) AS INTEGER) AS rank_no, *
FROM sums WHERE lost_sales > 0 QUALIFY rank_no <= 1000
