WITH g AS (SELECT DISTINCT retailer_key, item_key, end_day_key, gap_p95 FROM gap_thresholds),
p AS (SELECT *, lag(end_day_key) OVER w AS prev_end_day_key, lag(gap_p95) OVER w AS prev_gap_p95 FROM g
      WINDOW w AS (PARTITION BY retailer_key, item_key ORDER BY end_day_key))
SELECT retailer_key, item_key, prev_end_day_key, end_day_key, prev_gap_p95, gap_p95, gap_p95 / prev_gap_p95 AS change_ratio
FROM p WHERE prev_end_day_key IS NOT NULL AND prev_gap_p95 IS NOT NULL AND gap_p95 IS NOT NULL
