-- uses: stock_fact(19764, 19841, as_of)
, latest AS (
  SELECT * FROM inventory_fact
  QUALIFY file_id = max(file_id) OVER (PARTITION BY retailer_sku, store_num, tm_dim_key)
),
stock AS (
  SELECT tm_dim_key AS day_key, venue_dim_key AS venue_key, item_dim_key AS item_key,
         CASE WHEN bool_or(onsite_onhand_qty > 0 AND NOT isnan(onsite_onhand_qty)) THEN 'on_hand'
              WHEN bool_or(offsite_onhand_qty > 0 AND NOT isnan(offsite_onhand_qty)) THEN 'off_site'
              WHEN bool_or(on_order_qty > 0 AND NOT isnan(on_order_qty)) THEN 'on_order' ELSE 'not_ordered' END AS cause
  FROM latest GROUP BY ALL
),
counted AS (
  SELECT day_key, retailer_key, coalesce(cause, 'no_record') AS cause, count(*) AS oos_rows,
         count(DISTINCT venue_key) AS venues, count(DISTINCT item_key) AS items
  FROM fact LEFT JOIN stock USING (day_key, venue_key, item_key)
  WHERE status = 2 AND day_key IN (SELECT tm_dim_key FROM inventory_fact) GROUP BY ALL
)
SELECT *, oos_rows / sum(oos_rows) OVER (PARTITION BY day_key, retailer_key) AS oos_share FROM counted
