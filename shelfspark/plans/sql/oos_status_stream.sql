-- uses: stock_fact(19764, 19841, as_of)
SELECT DISTINCT day_key, retailer_key, venue_key, item_key, sales_gap, status, gap_threshold FROM fact
