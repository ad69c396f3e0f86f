-- uses: stock_fact(19764, 19841, as_of)
, o AS (SELECT *, day_key - dense_rank() OVER (PARTITION BY retailer_key, venue_key, item_key ORDER BY day_key) AS grp
        FROM fact WHERE status = 2)
SELECT retailer_key, venue_key, item_key, min(day_key) AS start_day_key, max(day_key) AS end_day_key,
       CAST(max(day_key) - min(day_key) + 1 AS INTEGER) AS days, max(sales_gap) AS max_sales_gap
FROM o GROUP BY retailer_key, venue_key, item_key, grp
