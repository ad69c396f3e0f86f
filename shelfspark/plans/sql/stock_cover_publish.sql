WITH latest AS (
  SELECT * FROM inventory_fact
  QUALIFY file_id = max(file_id) OVER (PARTITION BY retailer_sku, store_num, tm_dim_key)
),
sku AS (
  SELECT tm_dim_key AS day_key, venue_dim_key AS venue_key, item_dim_key AS item_key, retailer_sku, store_num,
         max(CASE WHEN onsite_onhand_qty > 0 AND NOT isnan(onsite_onhand_qty) THEN onsite_onhand_qty ELSE 0 END) AS on_hand,
         max(CASE WHEN on_order_qty > 0 AND NOT isnan(on_order_qty) THEN on_order_qty ELSE 0 END) AS on_order
  FROM latest GROUP BY ALL
),
stock AS (
  SELECT day_key, venue_key, item_key, sum(on_hand) AS on_hand_qty, sum(on_order) AS on_order_qty FROM sku GROUP BY ALL
),
sales AS (
  SELECT day_key, retailer_key, venue_key, item_key, coalesce(max(quantity) FILTER (WHERE NOT isnan(quantity)), 0) AS units
  FROM last_sold WHERE days_not_sold = 0 AND venue_key > 0 AND item_key > 0 GROUP BY ALL
),
sold AS (
  SELECT s.day_key, s.venue_key, s.item_key, any_value(on_hand_qty) AS on_hand_qty, any_value(on_order_qty) AS on_order_qty,
         coalesce(sum(units), 0) AS units_28d
  FROM stock s LEFT JOIN sales x ON x.venue_key = s.venue_key AND x.item_key = s.item_key
                                AND x.day_key BETWEEN s.day_key - 27 AND s.day_key
  GROUP BY ALL
)
SELECT *, CASE WHEN units_28d <> 0 THEN 28 * on_hand_qty / units_28d END AS cover_days FROM sold
