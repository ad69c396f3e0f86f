WITH cal AS (SELECT r.region, CAST(d.d AS DATE) AS load_date
  FROM (VALUES ('east'), ('west'), ('central'), ('north')) r(region),
       range(DATE '2024-03-22', DATE '2024-04-29', INTERVAL 1 DAY) d(d))
SELECT * FROM cal WHERE NOT EXISTS (SELECT 1 FROM osa_extract o WHERE o.region = cal.region
  AND CAST(o.calendar_dt AS DATE) = cal.load_date AND o.batch_id <= 20240430)
