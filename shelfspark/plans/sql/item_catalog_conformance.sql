SELECT item_key,
  coalesce(regexp_full_match(upc, '[0-9]{12}') AND
    CAST(substr(upc, 12, 1) AS INTEGER) = (10 - (3 * (CAST(substr(upc,1,1) AS INTEGER) + CAST(substr(upc,3,1) AS INTEGER)
      + CAST(substr(upc,5,1) AS INTEGER) + CAST(substr(upc,7,1) AS INTEGER) + CAST(substr(upc,9,1) AS INTEGER)
      + CAST(substr(upc,11,1) AS INTEGER)) + CAST(substr(upc,2,1) AS INTEGER) + CAST(substr(upc,4,1) AS INTEGER)
      + CAST(substr(upc,6,1) AS INTEGER) + CAST(substr(upc,8,1) AS INTEGER) + CAST(substr(upc,10,1) AS INTEGER)) % 10) % 10,
    false) AS upc_ok,
  coalesce(regexp_full_match(item_nbr, '[0-9]{9}'), false) AS item_nbr_ok,
  CASE WHEN upper(regexp_replace(item_status, '^\s+|\s+$', '', 'g')) IN ('A', 'I', 'D')
       THEN upper(regexp_replace(item_status, '^\s+|\s+$', '', 'g')) END AS status_code
FROM item_catalog
