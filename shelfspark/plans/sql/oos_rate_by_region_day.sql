-- uses: stock_fact(19764, 19841, as_of)
SELECT f.day_key, v.region, f.retailer_key, count(*) AS rated_count, count(*) FILTER (WHERE status = 2) AS oos_count,
       count(*) FILTER (WHERE status = 2) / count(*) AS oos_rate
FROM fact f JOIN venues v ON v.venue_key = f.venue_key WHERE f.status IN (1, 2) GROUP BY ALL
