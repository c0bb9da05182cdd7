-- The best prices of each token's newest usable response in each pull.
SELECT *
FROM response_quotes
QUALIFY row_number() OVER (PARTITION BY token_id, retrieve_time ORDER BY timestamp_unix DESC, response_id DESC) = 1
