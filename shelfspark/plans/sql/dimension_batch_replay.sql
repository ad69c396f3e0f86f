WITH m AS (SELECT vendor_num, min(file_id) AS first_file_id FROM po_staging WHERE vendor_num IS NOT NULL GROUP BY vendor_num)
SELECT vendor_num, first_file_id, CAST(30000 + row_number() OVER (ORDER BY first_file_id, md5(vendor_num), vendor_num) AS BIGINT) AS member_key
FROM m
