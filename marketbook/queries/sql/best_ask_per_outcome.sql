SELECT question_id, retrieve_time, outcome, ask_price FROM price_tracker WHERE retrieve_time IS NOT NULL
