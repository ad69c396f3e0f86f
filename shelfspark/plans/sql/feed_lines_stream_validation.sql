WITH recs AS (
  SELECT feed, file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM feed_lines
),
parsed AS (
  SELECT *, CASE WHEN body <> '' THEN list_transform(regexp_extract_all('|' || body, '\|("(?:[^"]|"")*"|[^|]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL
              WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
              ELSE x END) END AS f,
    CASE feed WHEN 'store_inventory' THEN 8 WHEN 'club_orders' THEN 6 WHEN 'vendor_master' THEN 3 WHEN 'dc_master' THEN 3 END AS width
  FROM recs
),
k AS (
  SELECT *, CASE
    WHEN body = '' THEN 'skipped'
    WHEN len(f) <> width THEN 'quarantined'
    WHEN feed <> 'store_inventory' THEN 'valid'
    WHEN f[5] IS NOT NULL AND NOT (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL) THEN 'quarantined'
    WHEN f[6] IS NOT NULL AND NOT regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN 'quarantined'
    WHEN f[8] IS NOT NULL AND (CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f[8], '%Y-%m-%d')
                                    WHEN regexp_full_match(f[8], '[0-9]{8}') THEN try_strptime(f[8], '%Y%m%d') END) IS NULL THEN 'quarantined'
    ELSE 'valid' END AS kind
  FROM parsed
)
SELECT file_name, any_value(feed) AS feed, count(*) FILTER (WHERE kind = 'valid') AS valid_lines,
       count(*) FILTER (WHERE kind = 'quarantined') AS quarantined_lines, count(*) FILTER (WHERE kind = 'skipped') AS skipped_lines
FROM k GROUP BY file_name
