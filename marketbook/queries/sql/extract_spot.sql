WITH sides AS (
    SELECT DISTINCT depth_id, currency_pair, retrieve_time, unnest(['bid', 'ask']) AS side,
        unnest([bids, asks]) AS entries
    FROM spot_depth
)
SELECT
    depth_id, side, position::INTEGER AS position, currency_pair, retrieve_time,
    try_cast(entry[1] AS DOUBLE) AS price, try_cast(entry[2] AS DOUBLE) AS volume
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM sides)
WHERE len(entry) = 2 AND isfinite(price) AND isfinite(volume)
