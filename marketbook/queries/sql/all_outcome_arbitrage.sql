WITH legs AS (
    SELECT * FROM listed_tokens QUALIFY count(DISTINCT nullif(token_id, '')) OVER (PARTITION BY question_id) = n_tokens
)
SELECT
    question_id, retrieve_time, n_tokens::INTEGER AS n_outcomes, count(ask_price)::INTEGER AS n_offered,
    CASE WHEN n_offered = n_tokens THEN round(sum(ask_price), 6) END AS total_ask,
    (total_ask < 1) IS TRUE AS is_arbitrage
FROM legs
JOIN token_price_history USING (token_id)
WHERE n_tokens >= 2
GROUP BY question_id, retrieve_time, n_tokens
