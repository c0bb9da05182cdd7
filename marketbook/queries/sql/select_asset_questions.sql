SELECT
    question_id, market_id, question, tags,
    (SELECT min(outcome) FROM price_tracker WHERE question_id = bet.question_id AND retrieve_time = bet.retrieve_time)
        AS first_outcome,
    market_end_date, yes_price AS yes_probability, time_frame
FROM asset_questions AS bet
WHERE is_latest AND asset = 'Bitcoin'
