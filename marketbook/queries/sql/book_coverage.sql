WITH answered AS (
    SELECT retrieve_time, token_id, bool_or(response_id IN (SELECT response_id FROM usable_responses)) AS usable
    FROM token_books
    GROUP BY ALL
)
SELECT
    retrieve_time,
    count(n_markets) AS n_wanted,
    count(n_markets) FILTER (usable) AS n_usable,
    count(n_markets) FILTER (NOT usable) AS n_failed,
    count(n_markets) FILTER (usable IS NULL) AS n_missing,
    count(*) - count(n_markets) AS n_unwanted
FROM open_token_ids
FULL JOIN answered USING (retrieve_time, token_id)
GROUP BY ALL
