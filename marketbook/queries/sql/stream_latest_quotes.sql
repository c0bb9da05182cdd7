SELECT *
FROM response_quotes
QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY retrieve_time DESC, timestamp_unix DESC, response_id DESC) = 1
