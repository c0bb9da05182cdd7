WITH quotes AS (
    SELECT
        token_id, epoch_ms(sides.retrieve_time * 1000) AS retrieve_time,
        max(highest) FILTER (lower(side) = 'bid') AS bid_price, min(lowest) FILTER (lower(side) = 'ask') AS ask_price,
        sum(sizes) FILTER (lower(side) = 'bid') AS bid_shares, sum(sizes) FILTER (lower(side) = 'ask') AS ask_shares,
        round((bid_price + ask_price) / 2, 6) AS mid, round(ask_price - bid_price, 6) AS spread
    FROM newest_sides AS sides
    GROUP BY ALL
)
SELECT quotes.*, earlier.retrieve_time AS prev_time, round(quotes.mid - earlier.mid, 6) AS mid_change
FROM quotes
ASOF LEFT JOIN (SELECT * FROM quotes WHERE mid IS NOT NULL) AS earlier
    ON quotes.token_id = earlier.token_id AND quotes.retrieve_time > earlier.retrieve_time
