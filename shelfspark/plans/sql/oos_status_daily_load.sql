-- uses: stock_fact(19841, 19841, fixed)
SELECT * FROM fact
