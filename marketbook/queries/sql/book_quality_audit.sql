WITH checked AS (
    SELECT
        token_id, time_text, side,
        unnest([
            if(timestamp_unix IS NULL OR retrieve_time IS NULL, 'bad_time', NULL),
            if(lower(side) NOT IN ('bid', 'ask'), 'bad_side', NULL),
            if(ladder IS NULL, 'bad_ladder', NULL),
            if(lowest <= 0 OR highest >= 1, 'bad_price', NULL),
            if(smallest <= 0, 'bad_size', NULL)
        ]) AS problem
    FROM book_sides
    UNION ALL
    SELECT token_id, time_text, side, 'orphan' FROM book_sides ANTI JOIN listed_tokens USING (token_id)
    UNION ALL
    SELECT DISTINCT token_id, time_text, bid.side, 'crossed'
    FROM book_sides AS bid
    JOIN book_sides AS ask USING (token_id, time_text)
    WHERE lower(bid.side) = 'bid' AND lower(ask.side) = 'ask' AND bid.highest >= ask.lowest
)
SELECT token_id, time_text AS timestamp_unix, side, problem FROM checked WHERE problem IS NOT NULL
