WITH sales AS (
  SELECT day_key, retailer_key, item_key, coalesce(max(quantity) FILTER (WHERE NOT isnan(quantity)), 0) AS units
  FROM last_sold WHERE days_not_sold = 0 AND venue_key > 0 AND item_key > 0 GROUP BY day_key, retailer_key, venue_key, item_key
),
scoped AS (
  SELECT day_key, retailer_key, 'item' AS scope, item_key AS scope_key, units FROM sales
  UNION ALL
  SELECT day_key, retailer_key, 'subcat', subcat_key, units FROM sales JOIN item_catalog USING (item_key) WHERE subcat_key IS NOT NULL
),
daily AS (SELECT day_key, retailer_key, scope, scope_key, sum(units) AS units FROM scoped GROUP BY ALL),
high AS (
  SELECT d, retailer_key, scope, scope_key
  FROM daily JOIN (SELECT CAST(range AS INTEGER) AS d FROM range(19792, 19842)) ON day_key BETWEEN d - 34 AND d
  GROUP BY ALL
  HAVING sum(units) FILTER (WHERE day_key > d - 7) >= 10 AND sum(units) FILTER (WHERE day_key <= d - 7) > 0
     AND sum(units) FILTER (WHERE day_key > d - 7) >= 2 * sum(units) FILTER (WHERE day_key <= d - 7) / 4
),
known AS (
  SELECT CAST(range AS INTEGER) AS exec_day_key, high.*,
         d - row_number() OVER (PARTITION BY range, retailer_key, scope, scope_key ORDER BY d) AS run
  FROM range(19792, 19842, 7) JOIN high ON d <= range
),
latest AS (
  SELECT exec_day_key, retailer_key, scope, scope_key, min(d) AS first, max(d) AS last FROM known
  GROUP BY exec_day_key, retailer_key, scope, scope_key, run
  QUALIFY row_number() OVER (PARTITION BY exec_day_key, retailer_key, scope, scope_key ORDER BY min(d) DESC) = 1
)
SELECT exec_day_key, retailer_key, scope, scope_key, 'spike' AS event, first AS event_day_key FROM latest
UNION ALL
SELECT exec_day_key, retailer_key, scope, scope_key, 'reset', last + 1 FROM latest WHERE last < exec_day_key
