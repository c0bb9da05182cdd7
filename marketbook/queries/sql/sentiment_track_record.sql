WITH observations AS (
    SELECT scored.retrieve_time, time_frame, score, arg_min(mid / spot - 1, later.retrieve_time) AS gain
    FROM sentiment_history AS scored
    JOIN spot_mid_history AS later
        ON later.retrieve_time BETWEEN scored.retrieve_time + INTERVAL 24 HOUR
            AND scored.retrieve_time + INTERVAL 48 HOUR
    WHERE currency_pair = 'BTCUSDC' AND mid IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
)
SELECT
    time_frame, count(score) AS n_obs, count(*) FILTER (score NOT BETWEEN 45 AND 54) AS n_calls,
    count(*) FILTER (score NOT BETWEEN 45 AND 54 AND (score - 50) * gain > 0) AS n_right,
    CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT gain) > 1 THEN corr(score, gain) END AS correlation
FROM scored_horizons
LEFT JOIN observations USING (time_frame)
GROUP BY time_frame
