-- uses: stock_fact(19764, 19841, as_of)
, w AS (SELECT *, (DATE '1970-01-01' + day_key) AS d FROM fact),
x AS (SELECT *, d - CAST((dayofweek(d) + 1) % 7 AS INTEGER) AS week_start FROM w)
SELECT retailer_key, week_start, count(*) FILTER (WHERE status IN (1, 2)) AS rated_count,
       count(*) FILTER (WHERE status = 2) AS oos_count,
       CASE WHEN count(*) FILTER (WHERE status IN (1, 2)) > 0
            THEN count(*) FILTER (WHERE status = 2) / count(*) FILTER (WHERE status IN (1, 2)) END AS oos_rate,
       count(DISTINCT day_key) AS days
FROM x GROUP BY ALL
