-- The sides of each token's newest book in each pull.
SELECT *
FROM book_sides
WHERE timestamp_unix IS NOT NULL AND retrieve_time IS NOT NULL AND lower(side) IN ('bid', 'ask')
QUALIFY timestamp_unix = max(timestamp_unix) OVER (PARTITION BY token_id, retrieve_time)
