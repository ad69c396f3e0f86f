WITH ev AS (
  SELECT retailer_key, scope_key,
         max(CASE WHEN event = 'spike' THEN event_day_key END) AS spike_day_key,
         max(CASE WHEN event = 'reset' THEN event_day_key END) AS reset_day_key
  FROM spike_events WHERE exec_day_key = 19841 AND retailer_key IN (1, 2) AND scope = 'item'
  GROUP BY ALL HAVING max(CASE WHEN event = 'spike' THEN event_day_key END) IS NOT NULL),
t AS (SELECT *, CASE WHEN 19841 - coalesce(reset_day_key, 19841) < 14 THEN -1
                     ELSE 19841 - coalesce(reset_day_key, 19841) - 14 + 3 END AS spike_threshold FROM ev)
SELECT retailer_key, scope_key AS item_key, spike_day_key, reset_day_key, spike_threshold FROM t
