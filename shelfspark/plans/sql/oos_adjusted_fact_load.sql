-- uses: stock_fact(19835, 19841, fixed) relabelling
SELECT * FROM adjusted
