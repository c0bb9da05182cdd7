SELECT question_id, outcome, token_id, retrieve_time, bid_price, ask_price, bid_shares, ask_shares FROM price_tracker
