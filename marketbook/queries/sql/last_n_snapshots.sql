SELECT * FROM price_tracker WHERE retrieve_time IS NOT NULL QUALIFY dense_rank() OVER (ORDER BY retrieve_time DESC) <= 2
