SELECT
    question_id, question, tags, outcome, winner, token_id, market_id, asset_id, retrieve_time,
    min(price) FILTER (lower(side) = 'ask') AS ask_price,
    max(price) FILTER (lower(side) = 'bid') AS bid_price,
    ask_price - bid_price AS market_spread,
    sum(shares) FILTER (lower(side) = 'bid') AS bid_shares,
    sum(shares) FILTER (lower(side) = 'ask') AS ask_shares,
    (ask_price + bid_price) / 2 AS list_price
FROM order_levels
GROUP BY ALL
