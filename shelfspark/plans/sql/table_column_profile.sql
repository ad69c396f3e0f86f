SELECT 'item_dim_key' AS column_name, 'bigint' AS data_type, count(item_dim_key) / count(*) AS non_null_share, count(*) FILTER (WHERE item_dim_key < 0) / count(*) AS negative_share, count(*) FILTER (WHERE item_dim_key > 0) / count(*) AS positive_share, count(*) FILTER (WHERE item_dim_key = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'venue_dim_key' AS column_name, 'bigint' AS data_type, count(venue_dim_key) / count(*) AS non_null_share, count(*) FILTER (WHERE venue_dim_key < 0) / count(*) AS negative_share, count(*) FILTER (WHERE venue_dim_key > 0) / count(*) AS positive_share, count(*) FILTER (WHERE venue_dim_key = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'vendor_dim_key' AS column_name, 'bigint' AS data_type, count(vendor_dim_key) / count(*) AS non_null_share, count(*) FILTER (WHERE vendor_dim_key < 0) / count(*) AS negative_share, count(*) FILTER (WHERE vendor_dim_key > 0) / count(*) AS positive_share, count(*) FILTER (WHERE vendor_dim_key = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'retailer_sku' AS column_name, 'bigint' AS data_type, count(retailer_sku) / count(*) AS non_null_share, count(*) FILTER (WHERE retailer_sku < 0) / count(*) AS negative_share, count(*) FILTER (WHERE retailer_sku > 0) / count(*) AS positive_share, count(*) FILTER (WHERE retailer_sku = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'store_num' AS column_name, 'int' AS data_type, count(store_num) / count(*) AS non_null_share, count(*) FILTER (WHERE store_num < 0) / count(*) AS negative_share, count(*) FILTER (WHERE store_num > 0) / count(*) AS positive_share, count(*) FILTER (WHERE store_num = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'dc_num' AS column_name, 'int' AS data_type, count(dc_num) / count(*) AS non_null_share, count(*) FILTER (WHERE dc_num < 0) / count(*) AS negative_share, count(*) FILTER (WHERE dc_num > 0) / count(*) AS positive_share, count(*) FILTER (WHERE dc_num = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'transaction_date' AS column_name, 'date' AS data_type, count(transaction_date) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'upc' AS column_name, 'string' AS data_type, count(upc) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'onsite_onhand_qty' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE onsite_onhand_qty IS NOT NULL AND NOT isnan(onsite_onhand_qty)) / count(*) AS non_null_share, count(*) FILTER (WHERE onsite_onhand_qty < 0) / count(*) AS negative_share, count(*) FILTER (WHERE onsite_onhand_qty > 0) / count(*) AS positive_share, count(*) FILTER (WHERE onsite_onhand_qty = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'offsite_onhand_qty' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE offsite_onhand_qty IS NOT NULL AND NOT isnan(offsite_onhand_qty)) / count(*) AS non_null_share, count(*) FILTER (WHERE offsite_onhand_qty < 0) / count(*) AS negative_share, count(*) FILTER (WHERE offsite_onhand_qty > 0) / count(*) AS positive_share, count(*) FILTER (WHERE offsite_onhand_qty = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'on_order_qty' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE on_order_qty IS NOT NULL AND NOT isnan(on_order_qty)) / count(*) AS non_null_share, count(*) FILTER (WHERE on_order_qty < 0) / count(*) AS negative_share, count(*) FILTER (WHERE on_order_qty > 0) / count(*) AS positive_share, count(*) FILTER (WHERE on_order_qty = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'unit_cost' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE unit_cost IS NOT NULL AND NOT isnan(unit_cost)) / count(*) AS non_null_share, count(*) FILTER (WHERE unit_cost < 0) / count(*) AS negative_share, count(*) FILTER (WHERE unit_cost > 0) / count(*) AS positive_share, count(*) FILTER (WHERE unit_cost = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'unit_sell' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE unit_sell IS NOT NULL AND NOT isnan(unit_sell)) / count(*) AS non_null_share, count(*) FILTER (WHERE unit_sell < 0) / count(*) AS negative_share, count(*) FILTER (WHERE unit_sell > 0) / count(*) AS positive_share, count(*) FILTER (WHERE unit_sell = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'status' AS column_name, 'string' AS data_type, count(status) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'item_status' AS column_name, 'string' AS data_type, count(item_status) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'markdown_status_cd' AS column_name, 'string' AS data_type, count(markdown_status_cd) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'vendor_num' AS column_name, 'string' AS data_type, count(vendor_num) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'avg_wk_tot_onhand_qty' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE avg_wk_tot_onhand_qty IS NOT NULL AND NOT isnan(avg_wk_tot_onhand_qty)) / count(*) AS non_null_share, count(*) FILTER (WHERE avg_wk_tot_onhand_qty < 0) / count(*) AS negative_share, count(*) FILTER (WHERE avg_wk_tot_onhand_qty > 0) / count(*) AS positive_share, count(*) FILTER (WHERE avg_wk_tot_onhand_qty = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'file_date' AS column_name, 'date' AS data_type, count(file_date) / count(*) AS non_null_share, CAST(NULL AS DOUBLE) AS negative_share, CAST(NULL AS DOUBLE) AS positive_share, 0.0::DOUBLE AS zero_share FROM inventory_fact
UNION ALL
SELECT 'file_id' AS column_name, 'bigint' AS data_type, count(file_id) / count(*) AS non_null_share, count(*) FILTER (WHERE file_id < 0) / count(*) AS negative_share, count(*) FILTER (WHERE file_id > 0) / count(*) AS positive_share, count(*) FILTER (WHERE file_id = 0) / count(*) AS zero_share FROM inventory_fact
UNION ALL
SELECT 'tm_dim_key' AS column_name, 'int' AS data_type, count(tm_dim_key) / count(*) AS non_null_share, count(*) FILTER (WHERE tm_dim_key < 0) / count(*) AS negative_share, count(*) FILTER (WHERE tm_dim_key > 0) / count(*) AS positive_share, count(*) FILTER (WHERE tm_dim_key = 0) / count(*) AS zero_share FROM inventory_fact
