-- uses: stock_fact(19764, 19841, as_of)
, c AS (SELECT item_key, count(*) AS z FROM fact WHERE status = 2 GROUP BY item_key),
t AS (SELECT sum(z) AS total FROM c)
SELECT item_key, z AS oos_rows_est, z / total AS share_est FROM c, t WHERE z >= 0.005 * total
