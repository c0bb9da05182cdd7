SELECT question_id, retrieve_time, market_id, yes_price, no_price, is_arbitrage FROM arbitrage_table
