SELECT
    token_id, hash, min(response_id) AS first_response_id, min(retrieve_time) AS first_seen,
    max(retrieve_time) AS last_seen,
    count(DISTINCT retrieve_time) AS n_pulls, count(DISTINCT response_id) AS n_responses
FROM token_books
WHERE hash != '' AND coalesce(bids, asks) IS NOT NULL
GROUP BY ALL
