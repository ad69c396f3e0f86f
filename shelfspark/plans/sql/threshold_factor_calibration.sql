-- uses: stock_fact(19764, 19841, as_of)
, factors AS (SELECT CAST(range / 8 AS DOUBLE) AS threshold_factor FROM range(2, 13)),
audits AS (
  SELECT DISTINCT o.* FROM osa_extract o WHERE audit_oos IS NOT NULL
),
pairs AS (
  SELECT c.*, audit_oos FROM audits a
  JOIN venues v USING (store_nbr) JOIN item_catalog i USING (item_nbr)
  JOIN classified c ON c.day_key = date_diff('day', DATE '1970-01-01', CAST(a.calendar_dt AS DATE))
                   AND c.venue_key = v.venue_key AND c.item_key = i.item_key
  WHERE thr IS NOT NULL
),
rated AS (
  SELECT threshold_factor, audit_oos,
         days_not_sold >= 3 AND coalesce(days_not_sold >= thr * threshold_factor OR days_not_sold >= ithr
                                         OR days_not_sold >= sthr, false) AS oos
  FROM pairs CROSS JOIN factors
),
counted AS (
  SELECT threshold_factor, count(oos) AS pairs, count(*) FILTER (WHERE oos AND audit_oos) AS hits,
         count(*) FILTER (WHERE oos AND NOT audit_oos) AS false_alarms,
         count(*) FILTER (WHERE NOT oos AND audit_oos) AS misses
  FROM factors LEFT JOIN rated USING (threshold_factor) GROUP BY ALL
)
SELECT *, CASE WHEN hits + false_alarms > 0 THEN hits / (hits + false_alarms) END AS precision,
       CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS recall
FROM counted
