-- uses: stock_fact(19764, 19841, as_of)
SELECT day_key, retailer_key, count(*) AS fact_rows, count(*) FILTER (WHERE status = 1) AS in_stock_rows,
       count(*) FILTER (WHERE status = 2) AS oos_rows, count(*) FILTER (WHERE status = 3) AS unrated_rows,
       day_key >= 19835 AS refreshed
FROM fact GROUP BY day_key, retailer_key
