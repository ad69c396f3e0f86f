WITH pf AS (SELECT retailer_sku, store_num, tm_dim_key, file_id, max(onsite_onhand_qty) AS onhand
            FROM inventory_fact GROUP BY ALL),
k AS (SELECT retailer_sku, store_num, tm_dim_key, count(*) AS file_count, min(file_id) AS first_file_id,
             max(file_id) AS last_file_id, arg_min(onhand, file_id) AS first_onhand, arg_max(onhand, file_id) AS last_onhand
      FROM pf GROUP BY ALL)
SELECT *, first_onhand IS DISTINCT FROM last_onhand AS changed FROM k WHERE file_count >= 2
