SELECT CAST(least(floor(10 * oos_probability), 9) AS INTEGER) AS bin, count(*) AS audited,
       avg(oos_probability) AS mean_probability, avg(CAST(audit_oos AS INTEGER)) AS audited_oos_share
FROM osa_extract WHERE audit_oos IS NOT NULL GROUP BY 1
