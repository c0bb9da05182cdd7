WITH offered AS (
    SELECT token_id, epoch_ms(entry.retrieve_time * 1000) AS retrieve_time, lower(side) AS side, price,
        sum(size) AS shares
    FROM book_entries AS entry
    SEMI JOIN newest_sides USING (token_id, time_text, side)
    WHERE size > 0
    GROUP BY ALL
)
SELECT
    token_id, retrieve_time, side, row_number() OVER outwards::INTEGER AS level, price, shares,
    sum(shares) OVER outwards AS cum_shares, sum(price * shares) OVER outwards AS cum_notional
FROM offered
WINDOW outwards AS (PARTITION BY token_id, retrieve_time, side ORDER BY if(side = 'bid', -price, price))
