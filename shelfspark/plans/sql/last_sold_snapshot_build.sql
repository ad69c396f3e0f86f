WITH sales AS (
  SELECT day_key, retailer_key, venue_key, item_key, quantity, net_amount FROM last_sold
  WHERE days_not_sold = 0 AND venue_key > 0 AND item_key > 0
  QUALIFY row_number() OVER (PARTITION BY day_key, retailer_key, venue_key, item_key ORDER BY
    CASE WHEN quantity IS NULL THEN 0 WHEN isnan(quantity) THEN 1 ELSE 2 END DESC, quantity DESC,
    CASE WHEN net_amount IS NULL THEN 0 WHEN isnan(net_amount) THEN 1 ELSE 2 END DESC, net_amount DESC) = 1
),
places AS (SELECT retailer_key, venue_key, item_key, min(day_key) AS since FROM sales GROUP BY ALL),
days AS (SELECT places.*, CAST(range AS INTEGER) AS day_key FROM places JOIN range(19758, 19842) ON range >= since)
SELECT d.day_key, d.retailer_key, d.venue_key, d.item_key, d.day_key - s.day_key AS days_not_sold, quantity, net_amount
FROM days d ASOF JOIN sales s
  ON d.retailer_key = s.retailer_key AND d.venue_key = s.venue_key AND d.item_key = s.item_key AND d.day_key >= s.day_key
