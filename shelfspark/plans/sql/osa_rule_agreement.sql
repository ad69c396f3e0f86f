-- uses: stock_fact(19764, 19841, as_of)
, cur AS (SELECT * FROM osa_extract WHERE batch_id <= 20240430
  QUALIFY row_number() OVER (PARTITION BY region, calendar_dt, store_nbr, item_nbr ORDER BY batch_id DESC, generated_at DESC) = 1),
p AS (SELECT c.region, c.osa_flag, f.status FROM cur c
      JOIN venues v ON v.store_nbr = c.store_nbr JOIN item_catalog i ON i.item_nbr = c.item_nbr
      JOIN fact f ON f.day_key = CAST(c.calendar_dt AS DATE) - DATE '1970-01-01' AND f.venue_key = v.venue_key
                 AND f.item_key = i.item_key AND f.status IN (1, 2)
      WHERE c.calendar_dt BETWEEN '2024-04-22' AND '2024-04-28')
SELECT region, count(*) FILTER (WHERE osa_flag = 1 AND status = 2) AS both_oos,
       count(*) FILTER (WHERE osa_flag = 1 AND status = 1) AS vendor_only,
       count(*) FILTER (WHERE osa_flag <> 1 AND status = 2) AS rule_only,
       count(*) FILTER (WHERE osa_flag <> 1 AND status = 1) AS neither,
       (count(*) FILTER (WHERE osa_flag = 1 AND status = 2) + count(*) FILTER (WHERE osa_flag <> 1 AND status = 1)) / count(*) AS agreement
FROM p GROUP BY region
