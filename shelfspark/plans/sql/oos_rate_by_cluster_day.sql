-- uses: stock_fact(19764, 19841, as_of)
, clusters AS (SELECT fips_code, min(cluster_id) AS cluster_id FROM fips_clusters GROUP BY fips_code),
vc AS (SELECT v.venue_key, c.cluster_id FROM venues v JOIN fips_attrs a ON a.fips_key = v.fips_key
       JOIN clusters c ON c.fips_code = a.fips_code)
SELECT f.day_key, f.retailer_key, vc.cluster_id, count(*) AS rated_count, count(*) FILTER (WHERE status = 2) AS oos_count,
       count(DISTINCT f.venue_key) AS stores, count(*) FILTER (WHERE status = 2) / count(*) AS oos_rate
FROM fact f JOIN vc ON vc.venue_key = f.venue_key WHERE f.status IN (1, 2) GROUP BY ALL
