-- uses: stock_fact(19764, 19841, as_of)
, s AS (SELECT day_key, retailer_key, status,
               CASE WHEN lag(day_key) OVER w = day_key - 1 THEN lag(status) OVER w END AS prev_status
        FROM fact WINDOW w AS (PARTITION BY retailer_key, venue_key, item_key ORDER BY day_key))
SELECT day_key, retailer_key, CAST(prev_status AS INTEGER) AS from_status, CAST(status AS INTEGER) AS to_status,
       count(*) AS store_items
FROM s WHERE prev_status IS NOT NULL GROUP BY ALL
