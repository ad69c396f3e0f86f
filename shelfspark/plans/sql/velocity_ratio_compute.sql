WITH sales AS (
  SELECT day_key, retailer_key, venue_key, item_key, coalesce(max(quantity) FILTER (WHERE NOT isnan(quantity)), 0) AS units
  FROM last_sold WHERE days_not_sold = 0 AND venue_key > 0 AND item_key > 0 GROUP BY ALL
),
versions AS (SELECT CAST(unnest([19813, 19820, 19827, 19834, 19841]) AS INTEGER) AS curr_day_key),
totals AS (
  SELECT curr_day_key, retailer_key, item_key,
         coalesce(sum(units) FILTER (WHERE day_key <= curr_day_key - 28), 0) AS base_units,
         coalesce(sum(units) FILTER (WHERE day_key > curr_day_key - 28), 0) AS curr_units
  FROM sales JOIN versions ON day_key > curr_day_key - 56 AND day_key <= curr_day_key GROUP BY ALL
)
SELECT curr_day_key - 28 AS base_day_key, curr_day_key, retailer_key, item_key, base_units, curr_units,
       CASE WHEN base_units <> 0 THEN curr_units / base_units END AS velocity_ratio
FROM totals
