-- Distinct rows tied at the chosen file id are broken by the other columns in table order.
SELECT item_dim_key, venue_dim_key, vendor_dim_key, retailer_sku, store_num, dc_num, transaction_date, upc, onsite_onhand_qty, offsite_onhand_qty, on_order_qty, unit_cost, unit_sell, status, item_status, markdown_status_cd, vendor_num, avg_wk_tot_onhand_qty, file_date, file_id, tm_dim_key FROM (SELECT DISTINCT * FROM inventory_fact)
QUALIFY row_number() OVER (PARTITION BY retailer_sku, store_num, tm_dim_key ORDER BY file_id, item_dim_key ASC NULLS FIRST, venue_dim_key ASC NULLS FIRST, vendor_dim_key ASC NULLS FIRST, dc_num ASC NULLS FIRST, transaction_date ASC NULLS FIRST, upc ASC NULLS FIRST, onsite_onhand_qty ASC NULLS FIRST, offsite_onhand_qty ASC NULLS FIRST, on_order_qty ASC NULLS FIRST, unit_cost ASC NULLS FIRST, unit_sell ASC NULLS FIRST, status ASC NULLS FIRST, item_status ASC NULLS FIRST, markdown_status_cd ASC NULLS FIRST, vendor_num ASC NULLS FIRST, avg_wk_tot_onhand_qty ASC NULLS FIRST, file_date ASC NULLS FIRST) = 1
