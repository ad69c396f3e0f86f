WITH parsed AS (
  SELECT feed, list_transform(regexp_extract_all('|' || regexp_replace(line, '\r$', ''), '\|("(?:[^"]|"")*"|[^|]*)', 1),
    lambda x: CASE WHEN x = '' THEN NULL
              WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
              ELSE x END) AS f
  FROM feed_lines WHERE regexp_replace(line, '\r$', '') <> ''
),
sizes AS (SELECT feed, count(*) AS records FROM parsed GROUP BY feed),
cells AS (SELECT feed, unnest(f) AS v, generate_subscripts(f, 1) AS position FROM parsed),
fits AS (
  SELECT *, regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL AS whole,
         regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') AS num,
         regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL AS dated
  FROM cells
),
counted AS (
  SELECT feed, CAST(position AS INTEGER) AS position, count(v) AS filled,
         CASE WHEN count(v) = 0 THEN 'text' WHEN bool_and(whole) FILTER (WHERE v IS NOT NULL) THEN 'int' WHEN bool_and(num) THEN 'decimal'
              WHEN bool_and(dated) FILTER (WHERE v IS NOT NULL) THEN 'date' ELSE 'text' END AS data_type,
         count(*) FILTER (WHERE num) AS number_count,
         count(*) FILTER (WHERE num AND TRY_CAST(v AS DOUBLE) < 0) AS neg, count(*) FILTER (WHERE num AND TRY_CAST(v AS DOUBLE) > 0) AS pos,
         count(*) FILTER (WHERE num AND TRY_CAST(v AS DOUBLE) = 0) AS zero
  FROM fits GROUP BY ALL
)
SELECT feed, position, data_type, number_count, filled / records AS non_null_share,
       CASE WHEN data_type IN ('int', 'decimal') THEN neg / records END AS negative_share,
       CASE WHEN data_type IN ('int', 'decimal') THEN pos / records END AS positive_share,
       CASE WHEN data_type IN ('int', 'decimal') THEN zero / records ELSE 0 END AS zero_share
FROM counted JOIN sizes USING (feed)
