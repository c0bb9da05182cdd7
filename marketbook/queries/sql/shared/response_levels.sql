-- One row per ladder entry of each usable response; the last one at each price.
WITH sides AS (
    SELECT response_id, 'bid' AS side, bids AS ladder FROM usable_responses
    UNION ALL
    SELECT response_id, 'ask', asks FROM usable_responses
),
entries AS (
    SELECT response_id, side, place, try_cast(level.price AS DOUBLE) AS price, try_cast(level.size AS DOUBLE) AS size
    FROM (SELECT *, unnest(ladder) AS level, generate_subscripts(ladder, 1) AS place FROM sides)
)
SELECT response_id, side, price, arg_max(size, place) AS size
FROM entries
WHERE isfinite(price) AND isfinite(size)
GROUP BY ALL
