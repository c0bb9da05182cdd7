WITH bets AS (
    SELECT
        neg_risk_market_id, target, yes_price,
        sum(yes_price * target) OVER in_set / sum(yes_price) OVER in_set AS centre
    FROM asset_questions
    JOIN typed_markets USING (question_id)
    WHERE is_latest AND asset = 'Bitcoin' AND yes_price > 0 AND target > 0 AND neg_risk
        AND neg_risk_market_id IS NOT NULL
    WINDOW in_set AS (PARTITION BY neg_risk_market_id)
)
SELECT
    neg_risk_market_id, count(*) AS n_markets, sum(yes_price) AS total_probability, min(centre) AS expected_price,
    sqrt(sum(yes_price * (target - centre) ^ 2) / sum(yes_price)) AS price_stddev,
    first(target ORDER BY yes_price DESC, target) AS likeliest_target
FROM bets
GROUP BY ALL
HAVING n_markets >= 2
