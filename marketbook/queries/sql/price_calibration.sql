SELECT
    least(floor(mid::DECIMAL(18, 6) * 10), 9)::INTEGER AS bucket, count(*) AS n_obs,
    count(DISTINCT question_id) AS n_markets, avg(mid) AS mean_price, avg(won) AS win_rate,
    avg((mid - won) ^ 2) AS brier
FROM (SELECT *, if(winner = 'true', 1, 0) AS won FROM listed_tokens WHERE n_winners = 1)
JOIN token_price_history USING (token_id)
WHERE mid BETWEEN 0 AND 1
GROUP BY ALL
