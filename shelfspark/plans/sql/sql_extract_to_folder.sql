SELECT day_key, retailer_key, venue_key, item_key, days_not_sold, DATE '2024-04-30' AS process_date
FROM last_sold WHERE day_key = 19841 AND retailer_key = 1 AND days_not_sold >= 3
