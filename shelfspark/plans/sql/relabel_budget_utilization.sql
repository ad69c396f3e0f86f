-- uses: stock_fact(19835, 19841, fixed) relabelling
, q AS (SELECT day_key, retailer_key, item_key, sum(quota) AS allocated FROM quotas GROUP BY ALL),
r AS (SELECT day_key, retailer_key, item_key, count(*) AS relabelled FROM adjustments GROUP BY ALL),
i AS (SELECT b.day_key, b.retailer_key, b.item_key, b.total_adjust_count AS budget,
             coalesce(q.allocated, 0) AS allocated, coalesce(r.relabelled, 0) AS relabelled
      FROM budgets b LEFT JOIN q USING (day_key, retailer_key, item_key) LEFT JOIN r USING (day_key, retailer_key, item_key))
SELECT day_key, retailer_key, count(*) FILTER (WHERE budget > 0) AS items_budgeted, CAST(sum(budget) AS BIGINT) AS budget,
       CAST(sum(allocated) AS BIGINT) AS allocated, CAST(sum(relabelled) AS BIGINT) AS relabelled,
       count(*) FILTER (WHERE allocated > budget) AS over_allocated_items,
       count(*) FILTER (WHERE budget > 0 AND relabelled < budget) AS under_relabelled_items
FROM i GROUP BY day_key, retailer_key
