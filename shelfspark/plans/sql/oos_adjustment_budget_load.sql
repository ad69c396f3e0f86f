-- uses: stock_fact(19835, 19841, fixed) relabelling
SELECT day_key, retailer_key, item_key, total_in_stock_count, total_rated_count, total_adjust_count, total_adjust_weight
FROM budgets
