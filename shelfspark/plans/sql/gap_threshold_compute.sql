WITH s AS (SELECT DISTINCT retailer_key, venue_key, item_key, day_key FROM last_sold
           WHERE days_not_sold = 0 AND venue_key > 0 AND item_key > 0 AND day_key <= 19841),
g AS (SELECT retailer_key, item_key, day_key - lag(day_key) OVER (PARTITION BY retailer_key, venue_key, item_key ORDER BY day_key) AS gap FROM s),
c AS (SELECT retailer_key, item_key, gap, count(*) AS c FROM g WHERE gap IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(c) OVER (PARTITION BY retailer_key, item_key ORDER BY gap) AS cum,
             sum(c) OVER (PARTITION BY retailer_key, item_key) AS n FROM c)
SELECT retailer_key, item_key, CAST(max(n) AS BIGINT) AS gaps, CAST(min(gap) FILTER (WHERE 100 * cum >= 95 * n) AS INTEGER) AS gap_p95
FROM r GROUP BY retailer_key, item_key
