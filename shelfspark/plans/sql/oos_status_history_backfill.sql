-- uses: stock_fact(19764, 19841, as_of)
SELECT * FROM fact
