-- uses: stock_fact(19841, 19841, fixed)
, c AS (SELECT retailer_key, item_key, count(*) AS oos_venues FROM fact WHERE status = 2 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY retailer_key ORDER BY oos_venues DESC, item_key) AS rank_no FROM c)
SELECT retailer_key, CAST(rank_no AS INTEGER) AS rank_no, item_key, oos_venues FROM r WHERE rank_no <= 10
