WITH r AS (SELECT *, generated_at >= CAST(CAST(calendar_dt AS DATE) + 4 AS TIMESTAMP) AS late FROM osa_extract)
SELECT region, calendar_dt,
       count(DISTINCT CASE WHEN NOT late AND osa_flag = 1 THEN store_nbr || chr(1) || item_nbr END) AS flagged_pairs,
       count(*) FILTER (WHERE NOT late) AS on_time_rows, count(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY region, calendar_dt HAVING count(*) FILTER (WHERE NOT late) > 0
