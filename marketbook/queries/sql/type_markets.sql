SELECT
    question_id, accepting_order_timestamp, accepting_orders, active, archived, closed, condition_id, description,
    enable_order_book, end_date_iso, fpmm, game_start_time, icon, image, is_50_50_outcome, maker_base_fee, market_slug,
    minimum_order_size, minimum_tick_size, neg_risk, neg_risk_market_id, neg_risk_request_id, notifications_enabled,
    question, rewards, seconds_delay, tag_text AS tags, taker_base_fee, token_outcome, token_price, token_token_id,
    token_winner, to_json(tokens)::VARCHAR AS tokens
FROM typed_markets
