WITH d AS (
  SELECT DISTINCT feed, CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})(_|\.)', 1), '%Y%m%d') AS DATE) AS delivery_date
  FROM feed_lines
),
r AS (SELECT feed, min(delivery_date) AS first_date, max(delivery_date) AS last_date FROM d WHERE delivery_date IS NOT NULL GROUP BY feed),
e AS (SELECT r.feed, r.first_date, r.last_date, CAST(x.x AS DATE) AS delivery_date
      FROM r, LATERAL (SELECT unnest(range(r.first_date, r.last_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS x) x)
SELECT feed, delivery_date AS missing_date, first_date, last_date FROM e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.feed = e.feed AND d.delivery_date = e.delivery_date)
