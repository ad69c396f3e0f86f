WITH recs AS (
  SELECT feed, file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM feed_lines
),
parsed AS (
  SELECT *, list_transform(regexp_extract_all('|' || body, '\|("(?:[^"]|"")*"|[^|]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL
              WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
              ELSE x END) AS f
  FROM recs WHERE body <> ''
),
keys AS (
  SELECT feed, file_name, 'item_nbr' AS key_column, 'Item' AS check_type, 'item' AS master, f[1] AS raw FROM parsed WHERE feed = 'store_inventory'
  UNION ALL SELECT feed, file_name, 'vendor_nbr' AS key_column, 'Vendor' AS check_type, 'vendor' AS master, f[2] AS raw FROM parsed WHERE feed = 'store_inventory'
  UNION ALL SELECT feed, file_name, 'store_nbr' AS key_column, 'Store' AS check_type, 'store' AS master, f[3] AS raw FROM parsed WHERE feed = 'store_inventory'
  UNION ALL SELECT feed, file_name, 'dc_nbr' AS key_column, 'DC' AS check_type, 'dc' AS master, f[4] AS raw FROM parsed WHERE feed = 'store_inventory'
  UNION ALL SELECT feed, file_name, 'item_nbr' AS key_column, 'Item' AS check_type, 'item' AS master, f[2] AS raw FROM parsed WHERE feed = 'club_orders'
  UNION ALL SELECT feed, file_name, 'vendor_nbr' AS key_column, 'Vendor' AS check_type, 'vendor' AS master, f[3] AS raw FROM parsed WHERE feed = 'club_orders'
  UNION ALL SELECT feed, file_name, 'club_nbr' AS key_column, 'Club' AS check_type, 'store' AS master, f[1] AS raw FROM parsed WHERE feed = 'club_orders'
  UNION ALL SELECT feed, file_name, 'dc_nbr' AS key_column, 'DC' AS check_type, 'dc' AS master, f[4] AS raw FROM parsed WHERE feed = 'club_orders'
),
masters AS (
  SELECT 'item' AS master, TRY_CAST(regexp_extract(trim(item_nbr), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) AS k FROM item_catalog
  UNION ALL SELECT 'store', TRY_CAST(regexp_extract(trim(store_nbr), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) FROM venues
  UNION ALL SELECT 'vendor', TRY_CAST(regexp_extract(trim(f[1]), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) FROM parsed WHERE feed = 'vendor_master'
  UNION ALL SELECT 'dc', TRY_CAST(regexp_extract(trim(f[1]), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) FROM parsed WHERE feed = 'dc_master'
),
casted AS (SELECT *, TRY_CAST(regexp_extract(trim(raw), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) AS k FROM keys),
agg AS (
  SELECT feed, key_column, check_type, count(DISTINCT raw) AS distinct_count,
    count(DISTINCT CASE WHEN raw IS NOT NULL AND k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM masters m WHERE m.master = casted.master AND m.k = casted.k) THEN k END) AS orphan_count
  FROM casted GROUP BY feed, key_column, check_type
)
SELECT feed, key_column, check_type, distinct_count, orphan_count,
  CASE WHEN distinct_count > 0 THEN orphan_count / distinct_count END AS orphan_share
FROM agg
