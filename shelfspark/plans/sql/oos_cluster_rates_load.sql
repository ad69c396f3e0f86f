-- uses: stock_fact(19835, 19841, fixed) relabelling
SELECT day_key, retailer_key, item_key, cluster_id, in_stock_count, rated_count, in_stock_rate, adjusted_rate, adjust_weight
FROM cluster_rates
