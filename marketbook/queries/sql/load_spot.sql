WITH winners AS (
    SELECT currency_pair, retrieve_time, side, price, last(volume ORDER BY depth_id, position) AS volume
    FROM extract_spot
    GROUP BY ALL
)
SELECT
    currency_pair, retrieve_time, side, price, coalesce(winners.volume, stored.volume) AS volume,
    CASE WHEN stored.side IS NULL THEN 'inserted' WHEN winners.side IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM type_spot AS stored
FULL JOIN winners USING (currency_pair, retrieve_time, side, price)
