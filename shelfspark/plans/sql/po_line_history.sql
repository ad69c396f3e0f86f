WITH s AS (SELECT po_num, po_line, file_id, upper(trim(po_status)) AS st FROM po_staging),
pf AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY po_num, po_line, file_id ORDER BY
         CASE st WHEN 'OPEN' THEN 1 WHEN 'RECEIVED' THEN 2 WHEN 'CLOSED' THEN 3 ELSE 0 END DESC, st DESC) = 1),
m AS (SELECT *, row_number() OVER w AS rn, lag(st) OVER w AS prev FROM pf
      WINDOW w AS (PARTITION BY po_num, po_line ORDER BY file_id)),
starts AS (SELECT * FROM m WHERE rn = 1 OR st IS DISTINCT FROM prev)
SELECT po_num, po_line, file_id AS valid_from_file_id,
       lead(file_id) OVER (PARTITION BY po_num, po_line ORDER BY file_id) AS valid_to_file_id,
       st AS po_status,
       lead(file_id) OVER (PARTITION BY po_num, po_line ORDER BY file_id) IS NULL AS is_current
FROM starts
