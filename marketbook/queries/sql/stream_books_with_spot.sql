SELECT
    response_id, token_id, timestamp_unix,
    max(pull.retrieve_time) AS spot_time, arg_max(mid, pull.retrieve_time) AS spot_price
FROM usable_responses
LEFT JOIN (SELECT * FROM landed_mids WHERE currency_pair = 'BTCUSDC') AS pull
    ON pull.retrieve_time BETWEEN timestamp_unix - 86400 AND timestamp_unix
GROUP BY ALL
