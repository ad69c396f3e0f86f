WITH r AS (
  SELECT po_num, po_line, file_id, trim(vendor_num) AS vendor_num,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(order_date, '[0-9]{8}') THEN CAST(try_strptime(order_date, '%Y%m%d') AS DATE) END AS od,
    CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(received_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(received_date, '[0-9]{8}') THEN CAST(try_strptime(received_date, '%Y%m%d') AS DATE) END AS rd
  FROM po_staging
),
o AS (SELECT po_num, po_line, vendor_num, od FROM r
      QUALIFY row_number() OVER (PARTITION BY po_num, po_line ORDER BY file_id, od DESC NULLS LAST, vendor_num) = 1),
rc AS (SELECT po_num, po_line, rd FROM r WHERE rd IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY po_num, po_line ORDER BY file_id DESC, rd DESC) = 1),
l AS (SELECT o.vendor_num, rc.rd - o.od AS lead_days FROM o JOIN rc USING (po_num, po_line) WHERE o.od IS NOT NULL)
SELECT vendor_num, count(*) AS lines, avg(lead_days) AS avg_lead_days, CAST(min(lead_days) AS INTEGER) AS min_lead_days,
       CAST(max(lead_days) AS INTEGER) AS max_lead_days
FROM l GROUP BY vendor_num
