-- The book sides after the landed responses were loaded, with what the load did to each.
WITH winners AS (
    SELECT
        response_id, token_id, timestamp_unix::VARCHAR AS time_text, side, retrieve_time, n_levels, shares,
        CASE WHEN market NOT IN ('nan', 'N/A') THEN market END AS market_id,
        CASE WHEN asset_id NOT IN ('nan', 'N/A') THEN asset_id END AS asset_id,
        CASE WHEN hash NOT IN ('nan', 'N/A') THEN hash END AS hash
    FROM extract_books
    QUALIFY row_number() OVER (PARTITION BY token_id, timestamp_unix, side
        ORDER BY retrieve_time DESC, response_id DESC) = 1
),
applied AS (
    SELECT winners.*, if(stored.token_id IS NULL, 'inserted', 'updated') AS action
    FROM winners
    LEFT JOIN book_rows AS stored USING (token_id, time_text, side)
    WHERE (stored.retrieve_time > winners.retrieve_time) IS NOT TRUE
)
SELECT * FROM applied
UNION ALL BY NAME
SELECT token_id, time_text, side, retrieve_time, n_levels, shares, market_id, asset_id, hash, 'kept' AS action
FROM book_sides
ANTI JOIN applied USING (token_id, time_text, side)
