SELECT region, max(CAST(calendar_dt AS DATE)) AS latest_calendar_dt, max(batch_id) AS latest_batch_id,
  CAST(DATE '2024-04-28' - max(CAST(calendar_dt AS DATE)) AS INTEGER) AS days_behind,
  count(DISTINCT CASE WHEN CAST(calendar_dt AS DATE) BETWEEN DATE '2024-03-22' AND DATE '2024-04-28' THEN calendar_dt END) AS window_slices
FROM osa_extract WHERE batch_id <= 20240430 GROUP BY region
