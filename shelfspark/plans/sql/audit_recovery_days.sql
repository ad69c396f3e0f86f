-- uses: stock_fact(19764, 19841, as_of)
, found AS (
  SELECT DISTINCT date_diff('day', DATE '1970-01-01', CAST(calendar_dt AS DATE)) AS day_key, venue_key, item_key, region
  FROM (SELECT DISTINCT calendar_dt, store_nbr, item_nbr FROM osa_extract WHERE audit_oos)
  JOIN (SELECT venue_key, store_nbr, region FROM venues) USING (store_nbr) JOIN item_catalog USING (item_nbr)
),
recovered AS (
  SELECT f.day_key, f.venue_key, f.item_key, f.region,
         CASE WHEN bool_or(s.day_key = f.day_key AND status = 2) THEN true
              WHEN bool_or(s.day_key = f.day_key AND status = 1) THEN false END AS rule_oos,
         min(s.day_key) FILTER (WHERE s.day_key > f.day_key AND sales_gap = 0) AS next_sale_day_key
  FROM found f LEFT JOIN fact s ON s.venue_key = f.venue_key AND s.item_key = f.item_key AND s.day_key >= f.day_key
  GROUP BY ALL
)
SELECT *, next_sale_day_key - day_key AS recovery_days FROM recovered
