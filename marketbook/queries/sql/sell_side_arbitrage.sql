SELECT
    question_id, retrieve_time, n_outcomes, round(sum(bid_price), 6) AS total_bid, total_bid * 100 - 100 AS profit_pct
FROM listed_tokens
JOIN (SELECT token_id, retrieve_time, price AS bid_price FROM depth_curve WHERE side = 'bid' AND level = 1)
    USING (token_id)
JOIN all_outcome_arbitrage USING (question_id, retrieve_time)
GROUP BY ALL
HAVING count(bid_price) = n_outcomes AND total_bid > 1
