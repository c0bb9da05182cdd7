SELECT
    question_id, question, tags, outcome, winner, token_id, market_id, asset_id,
    epoch_ms(timestamp_unix * 1000) AS orderbook_timestamp, epoch_ms(retrieve_time * 1000) AS retrieve_time,
    market_end_date, side, entry.price, size AS shares
FROM book_entries AS entry
JOIN listed_tokens USING (token_id)
