SELECT question_id, retrieve_time, market_id, outcomes, yes_price, no_price, yes_instances, no_instances
FROM arbitrage_table
