-- uses: stock_fact(19764, 19841, as_of)
SELECT f.day_key, f.retailer_key, c.subcat_key, count(*) AS rated_count, count(*) FILTER (WHERE status = 2) AS oos_count,
       count(*) FILTER (WHERE status = 2) / count(*) AS oos_rate, count(DISTINCT f.item_key) AS items
FROM fact f LEFT JOIN item_catalog c ON c.item_key = f.item_key WHERE f.status IN (1, 2) GROUP BY ALL
