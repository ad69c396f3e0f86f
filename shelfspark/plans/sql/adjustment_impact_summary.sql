-- uses: stock_fact(19835, 19841, fixed) relabelling
, b AS (SELECT day_key, retailer_key, count(*) AS fact_rows, count(*) FILTER (WHERE status = 2) AS oos_before,
               count(*) FILTER (WHERE status IN (1, 2)) AS rated FROM fact GROUP BY ALL),
a AS (SELECT day_key, retailer_key, count(*) FILTER (WHERE status = 2) AS oos_after,
             count(*) FILTER (WHERE status IN (1, 2)) AS rated FROM adjusted GROUP BY ALL)
SELECT day_key, retailer_key, fact_rows, oos_before, oos_after, oos_before - oos_after AS relabelled,
       CASE WHEN b.rated > 0 THEN oos_before / b.rated END AS rate_before,
       CASE WHEN a.rated > 0 THEN oos_after / a.rated END AS rate_after
FROM b JOIN a USING (day_key, retailer_key)
