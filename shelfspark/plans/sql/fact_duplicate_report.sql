WITH r AS (SELECT day_key, retailer_key, venue_key, item_key, days_not_sold, quantity, net_amount, count(*) AS copies
           FROM last_sold GROUP BY ALL),
k AS (SELECT day_key, retailer_key, venue_key, item_key, count(*) AS versions, sum(copies) AS copies FROM r GROUP BY ALL)
SELECT day_key, CAST(sum(copies) AS BIGINT) AS row_count, CAST(sum(versions) AS BIGINT) AS distinct_row_count,
       CAST(sum(copies) - sum(versions) AS BIGINT) AS repeated_row_count,
       count(*) FILTER (WHERE versions >= 2) AS conflicting_key_count,
       CAST(coalesce(sum(copies) FILTER (WHERE venue_key <= 0 OR item_key <= 0), 0) AS BIGINT) AS unknown_member_rows
FROM k GROUP BY day_key
