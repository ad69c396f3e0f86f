-- uses: stock_fact(19764, 19841, as_of)
, p AS (SELECT venue_key, count(*) AS rated_count, count(*) FILTER (WHERE status = 2) / count(*) AS oos_rate
        FROM fact WHERE day_key BETWEEN 19835 AND 19841 AND status IN (1, 2) GROUP BY venue_key)
SELECT p.venue_key, v.region, p.rated_count, p.oos_rate,
       CAST(rank() OVER (PARTITION BY v.region ORDER BY p.oos_rate DESC) AS INTEGER) AS rank_in_region
FROM p JOIN venues v USING (venue_key)
