SELECT
    line_id, feed,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
        WHEN document IS NULL THEN 'corrupt'
        WHEN feed NOT IN ('catalog', 'book', 'spot') THEN 'unknown_feed'
        WHEN feed = 'catalog' AND json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_payload'
        WHEN feed != 'catalog' AND NOT list_contains(json_type(document, ['$.bids', '$.asks']), 'ARRAY')
            THEN 'no_payload'
        WHEN (document ->> 'retrieve_time') IS NULL THEN 'no_key'
        WHEN feed = 'book' AND (document ->> 'token_id') IS NULL THEN 'no_key'
        WHEN feed = 'spot' AND (document ->> 'currency_pair') IS NULL THEN 'no_key'
    END AS reason,
    count(*) AS n_deliveries
FROM landed_documents
WHERE reason IS NOT NULL
GROUP BY ALL
