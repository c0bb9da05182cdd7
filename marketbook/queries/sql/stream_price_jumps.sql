SELECT
    response_id, token_id, retrieve_time, timestamp_unix,
    lag(mid) OVER (PARTITION BY token_id ORDER BY retrieve_time, timestamp_unix, response_id) AS prev_mid,
    mid, round(mid - prev_mid, 6) AS mid_change
FROM response_quotes
WHERE mid IS NOT NULL
QUALIFY abs(mid_change) >= 0.05
