-- Distinct rows tied at the chosen file id are broken by the other columns in table order.
SELECT item_dim_key, venue_dim_key, vendor_dim_key, retailer_sku, store_num, dc_num, transaction_date, upc, onsite_onhand_qty, offsite_onhand_qty, on_order_qty, unit_cost, unit_sell, status, item_status, markdown_status_cd, vendor_num, avg_wk_tot_onhand_qty, file_date, file_id, tm_dim_key FROM (SELECT DISTINCT * FROM inventory_fact)
QUALIFY row_number() OVER (PARTITION BY retailer_sku, store_num, tm_dim_key ORDER BY file_id DESC, item_dim_key DESC NULLS LAST, venue_dim_key DESC NULLS LAST, vendor_dim_key DESC NULLS LAST, dc_num DESC NULLS LAST, transaction_date DESC NULLS LAST, upc DESC NULLS LAST, onsite_onhand_qty DESC NULLS LAST, offsite_onhand_qty DESC NULLS LAST, on_order_qty DESC NULLS LAST, unit_cost DESC NULLS LAST, unit_sell DESC NULLS LAST, status DESC NULLS LAST, item_status DESC NULLS LAST, markdown_status_cd DESC NULLS LAST, vendor_num DESC NULLS LAST, avg_wk_tot_onhand_qty DESC NULLS LAST, file_date DESC NULLS LAST) = 1
