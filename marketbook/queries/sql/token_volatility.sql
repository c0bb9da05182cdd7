WITH quotes AS (SELECT * FROM token_price_history WHERE mid IS NOT NULL),
pairs AS (
    SELECT
        token_id, now.retrieve_time, now.mid AS own_mid, past.mid, past.mid_change,
        now.retrieve_time::DATE - past.retrieve_time::DATE <= 6 AS in_week
    FROM quotes AS now
    JOIN quotes AS past USING (token_id)
    WHERE past.retrieve_time <= now.retrieve_time
)
SELECT
    token_id, retrieve_time, count(*) FILTER (in_week) AS n_quotes,
    min(mid) FILTER (in_week) AS low, max(mid) FILTER (in_week) AS high, avg(mid) FILTER (in_week) AS mean_mid,
    stddev_samp(mid_change) FILTER (in_week) AS volatility, max(mid - own_mid) AS drawdown
FROM pairs
GROUP BY ALL
