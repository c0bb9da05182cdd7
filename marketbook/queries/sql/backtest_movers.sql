WITH bought AS (
    SELECT direction, threshold_cents, token_id, retrieve_time AS entry_time, 100 * avg_price AS cost
    FROM token_price_history
    JOIN fill_cost USING (token_id, retrieve_time)
    CROSS JOIN (VALUES ('rise'), ('fall')) AS directions(direction)
    CROSS JOIN (VALUES (2), (5), (10)) AS thresholds(threshold_cents)
    WHERE side = 'ask' AND order_size = 100 AND complete
        AND if(direction = 'rise', mid_change, -mid_change) >= threshold_cents / 100
    QUALIFY retrieve_time = min(retrieve_time) OVER (PARTITION BY direction, threshold_cents, token_id)
),
marks AS (
    SELECT token_id, arg_max(mid, retrieve_time) AS mid FROM token_price_history WHERE mid IS NOT NULL GROUP BY token_id
),
results AS (
    SELECT token_id, count(*) FILTER (winner = 'true') AS wins FROM listed_tokens WHERE n_winners = 1 GROUP BY token_id
)
SELECT
    bought.*,
    CASE WHEN wins > 0 THEN 'won' WHEN wins = 0 THEN 'lost' ELSE 'open' END AS status,
    CASE status WHEN 'won' THEN 100 WHEN 'lost' THEN 0 ELSE 100 * mid END AS value,
    round(value - cost, 6) AS profit
FROM bought
JOIN marks USING (token_id)
LEFT JOIN results USING (token_id)
