-- uses: stock_fact(19764, 19841, as_of)
, inv AS (SELECT DISTINCT * FROM inventory_fact),
latest AS (SELECT * FROM inv QUALIFY row_number() OVER (PARTITION BY retailer_sku, store_num, tm_dim_key
           ORDER BY file_id DESC, item_dim_key DESC NULLS LAST, venue_dim_key DESC NULLS LAST, onsite_onhand_qty DESC NULLS LAST, on_order_qty DESC NULLS LAST) = 1)
, stocked AS (SELECT * FROM latest WHERE onsite_onhand_qty > 0
           QUALIFY row_number() OVER (PARTITION BY tm_dim_key, venue_dim_key, item_dim_key
           ORDER BY onsite_onhand_qty DESC, on_order_qty DESC NULLS LAST) = 1)
SELECT f.day_key, f.retailer_key, f.venue_key, f.item_key, f.sales_gap, l.onsite_onhand_qty, l.on_order_qty
FROM fact f JOIN stocked l ON l.tm_dim_key = f.day_key AND l.venue_dim_key = f.venue_key AND l.item_dim_key = f.item_key
WHERE f.status = 2
