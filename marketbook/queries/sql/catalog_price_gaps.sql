WITH shown AS (
    SELECT retrieve_time, token.token_id, last(token.price ORDER BY page_id, position, place) AS catalog_price
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM catalog_entries)
    WHERE token.price IS NOT NULL
    GROUP BY ALL
)
SELECT
    retrieve_time, token_id, catalog_price, bid_price, ask_price, round(catalog_price - mid, 6) AS gap,
    catalog_price NOT BETWEEN bid_price AND ask_price AS outside_spread
FROM shown
JOIN pull_quotes USING (retrieve_time, token_id)
WHERE mid IS NOT NULL
