-- uses: stock_fact(19764, 19841, as_of)
, d AS (SELECT retailer_key, item_key, day_key, count(*) AS rated, count(*) FILTER (WHERE status = 2) AS oos
        FROM fact WHERE status IN (1, 2) GROUP BY ALL),
i AS (SELECT retailer_key, item_key, count(*) AS rated_days, count(*) FILTER (WHERE 2 * oos >= rated) AS oos_days
      FROM d GROUP BY ALL)
SELECT retailer_key, item_key, rated_days, oos_days, oos_days / rated_days AS oos_day_share FROM i WHERE oos_days >= 14
