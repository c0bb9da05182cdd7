-- The quote history after the landed catalog and books were loaded, with each market's end date.
WITH staged_markets AS (
    SELECT entry.*, nullif(nullif(staged.question, 'nan'), 'N/A') AS wording, staged.end_date_iso AS thousands
    FROM extract_catalog AS staged
    JOIN catalog_entries AS entry USING (page_id, position)
    WHERE staged.question_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry.question_id
        ORDER BY entry.retrieve_time DESC, page_id DESC, position DESC) = 1
),
listings AS (
    SELECT question_id, question, tags, market_end_date, token_id, outcome, winner
    FROM listed_tokens
    ANTI JOIN staged_markets USING (question_id)
    UNION ALL
    SELECT question_id, wording, tag_text, epoch_ms(thousands * 1000000), token.token_id, token.outcome,
        token.winner::VARCHAR
    FROM (SELECT *, unnest(tokens) AS token FROM staged_markets)
),
entries AS (
    SELECT entry.token_id, entry.market_id, entry.asset_id, entry.retrieve_time, entry.side, price, size
    FROM book_entries AS entry
    JOIN merged_sides AS merged USING (token_id, time_text, side)
    WHERE action = 'kept'
    UNION ALL
    SELECT token_id, market_id, asset_id, retrieve_time, side, price, size
    FROM merged_sides
    JOIN response_levels USING (response_id, side)
)
SELECT
    question_id, question, tags, outcome, winner, token_id, market_id, asset_id,
    epoch_ms(entries.retrieve_time * 1000) AS retrieve_time, market_end_date,
    min(price) FILTER (lower(side) = 'ask') AS ask_price,
    max(price) FILTER (lower(side) = 'bid') AS bid_price,
    ask_price - bid_price AS market_spread,
    sum(size) FILTER (lower(side) = 'bid') AS bid_shares,
    sum(size) FILTER (lower(side) = 'ask') AS ask_shares,
    (ask_price + bid_price) / 2 AS list_price
FROM entries
JOIN listings USING (token_id)
GROUP BY ALL
