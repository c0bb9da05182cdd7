-- The best prices of each usable response.
SELECT
    token_id, response_id, retrieve_time, timestamp_unix,
    max(price) FILTER (side = 'bid') AS bid_price,
    min(price) FILTER (side = 'ask') AS ask_price,
    (bid_price + ask_price) / 2 AS mid
FROM usable_responses
LEFT JOIN response_levels USING (response_id)
GROUP BY token_id, response_id, retrieve_time, timestamp_unix
