WITH g AS (
  SELECT DISTINCT retailer_key, item_key, gap_p95 FROM gap_thresholds
  WHERE end_day_key = 19841 AND retailer_key IN (1, 2) AND item_key IN (SELECT item_key FROM item_catalog)),
v AS (SELECT DISTINCT retailer_key, item_key, velocity_ratio FROM velocity
      WHERE base_day_key = 19477 AND curr_day_key = 19841)
SELECT g.retailer_key, g.item_key, g.gap_p95 AS raw_gap_threshold, v.velocity_ratio,
       CASE WHEN v.velocity_ratio > 1 THEN g.gap_p95 / v.velocity_ratio ELSE g.gap_p95 END AS gap_threshold
FROM g LEFT JOIN v USING (retailer_key, item_key)
