WITH staged AS (SELECT DISTINCT * FROM po_staging WHERE file_id BETWEEN 2024042200 AND 2024042899),
vals AS (
  SELECT 'po_status' AS attribute, CAST(po_status AS VARCHAR) AS value FROM staged WHERE po_status IS NOT NULL
  UNION SELECT 'po_type' AS attribute, CAST(po_type AS VARCHAR) AS value FROM staged WHERE po_type IS NOT NULL
  UNION SELECT 'carrier_name' AS attribute, CAST(carrier_name AS VARCHAR) AS value FROM staged WHERE carrier_name IS NOT NULL
  UNION SELECT 'event_desc' AS attribute, CAST(event_desc AS VARCHAR) AS value FROM staged WHERE event_desc IS NOT NULL
  UNION SELECT 'dept_num' AS attribute, CAST(dept_num AS VARCHAR) AS value FROM staged WHERE dept_num IS NOT NULL
  UNION SELECT 'new_item_flag' AS attribute, CAST(new_item_flag AS VARCHAR) AS value FROM staged WHERE new_item_flag IS NOT NULL
  UNION SELECT 'fresh_flag' AS attribute, CAST(fresh_flag AS VARCHAR) AS value FROM staged WHERE fresh_flag IS NOT NULL
),
dict AS (SELECT attribute, value, CAST(30000 + row_number() OVER (PARTITION BY attribute ORDER BY md5(value), value) AS BIGINT) AS key FROM vals)
SELECT s.po_num, s.po_line, s.file_id, d_po_status.key AS po_status_key, d_po_type.key AS po_type_key, d_carrier_name.key AS carrier_name_key, d_event_desc.key AS event_desc_key, d_dept_num.key AS dept_num_key, d_new_item_flag.key AS new_item_flag_key, d_fresh_flag.key AS fresh_flag_key
FROM staged s
LEFT JOIN dict d_po_status ON d_po_status.attribute = 'po_status' AND d_po_status.value = CAST(s.po_status AS VARCHAR)
LEFT JOIN dict d_po_type ON d_po_type.attribute = 'po_type' AND d_po_type.value = CAST(s.po_type AS VARCHAR)
LEFT JOIN dict d_carrier_name ON d_carrier_name.attribute = 'carrier_name' AND d_carrier_name.value = CAST(s.carrier_name AS VARCHAR)
LEFT JOIN dict d_event_desc ON d_event_desc.attribute = 'event_desc' AND d_event_desc.value = CAST(s.event_desc AS VARCHAR)
LEFT JOIN dict d_dept_num ON d_dept_num.attribute = 'dept_num' AND d_dept_num.value = CAST(s.dept_num AS VARCHAR)
LEFT JOIN dict d_new_item_flag ON d_new_item_flag.attribute = 'new_item_flag' AND d_new_item_flag.value = CAST(s.new_item_flag AS VARCHAR)
LEFT JOIN dict d_fresh_flag ON d_fresh_flag.attribute = 'fresh_flag' AND d_fresh_flag.value = CAST(s.fresh_flag AS VARCHAR)
