-- The raw book sides with typed times. A side is identified by token_id, time_text and side.
SELECT
    token_id, side, timestamp_unix AS time_text,
    CASE WHEN market NOT IN ('', 'nan', 'N/A') THEN market END AS market_id,
    CASE WHEN asset_id NOT IN ('', 'nan', 'N/A') THEN asset_id END AS asset_id,
    CASE WHEN hash NOT IN ('', 'nan', 'N/A') THEN hash END AS hash,
    try_cast(regexp_extract(timestamp_unix, '^([0-9]+)(\.0+)?$', 1) AS BIGINT) AS timestamp_unix,
    try_cast(regexp_extract(retrieve_time, '^([0-9]+)(\.0+)?$', 1) AS BIGINT) AS retrieve_time,
    CASE WHEN json_valid(orderbook) AND regexp_matches(orderbook, '^\s*\{') THEN orderbook END AS ladder
FROM books_raw
