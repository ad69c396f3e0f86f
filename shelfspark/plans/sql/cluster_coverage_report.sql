WITH c AS (SELECT fips_code, min(cluster_id) AS cluster_id FROM fips_clusters GROUP BY fips_code)
SELECT v.venue_key, v.retailer_key, a.fips_code,
  CASE WHEN v.fips_key IS NOT NULL AND a.fips_key IS NOT NULL AND c.cluster_id IS NOT NULL THEN c.cluster_id END AS cluster_id,
  CASE WHEN v.fips_key IS NULL THEN 'no_fips_key' WHEN a.fips_key IS NULL THEN 'unknown_fips_key'
       WHEN c.cluster_id IS NULL THEN 'unclustered_code' ELSE 'resolved' END AS reason
FROM venues v LEFT JOIN fips_attrs a ON a.fips_key = v.fips_key LEFT JOIN c ON c.fips_code = a.fips_code
