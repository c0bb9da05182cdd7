SELECT
    currency_pair, epoch_ms(level.retrieve_time * 1000) AS retrieve_time,
    max(price) FILTER (side = 'bid') AS bid_price, min(price) FILTER (side = 'ask') AS ask_price,
    (bid_price + ask_price) / 2 AS mid, (ask_price - bid_price) / nullif(mid, 0) * 10000 AS spread_bps,
    sum(volume) FILTER (side = 'bid' AND price IS NOT NULL) AS bid_volume,
    sum(volume) FILTER (side = 'ask' AND price IS NOT NULL) AS ask_volume
FROM type_spot AS level
WHERE level.retrieve_time IS NOT NULL
GROUP BY ALL
