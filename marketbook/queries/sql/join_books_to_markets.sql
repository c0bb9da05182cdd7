SELECT
    question_id, outcome, token_id, epoch_ms(timestamp_unix * 1000) AS orderbook_timestamp,
    epoch_ms(retrieve_time * 1000) AS retrieve_time, market_end_date, side, n_levels
FROM book_sides
JOIN listed_tokens USING (token_id)
