SELECT
    question_id, market_id, question, tags, yes_price, no_price,
    (1 - (yes_price + no_price)) * 100 AS guaranteed_profit_percentage
FROM arbitrage_table
QUALIFY is_arbitrage = 1 AND retrieve_time = max(retrieve_time) OVER ()
