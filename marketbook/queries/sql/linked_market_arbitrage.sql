WITH members AS (
    SELECT question_id, neg_risk_market_id, count(*) OVER (PARTITION BY neg_risk_market_id) AS n_markets
    FROM typed_markets
    WHERE neg_risk AND neg_risk_market_id IS NOT NULL
),
offers AS (
    SELECT members.*, retrieve_time, min(ask_price) AS offer
    FROM members
    JOIN listed_tokens USING (question_id)
    JOIN token_price_history USING (token_id)
    WHERE n_markets >= 2 AND lower(outcome) = 'yes' AND ask_price IS NOT NULL
    GROUP BY ALL
)
SELECT
    neg_risk_market_id, retrieve_time, n_markets, count(*) AS n_offered,
    CASE WHEN n_offered = n_markets THEN round(sum(offer), 6) END AS total_ask, (total_ask < 1) IS TRUE AS is_arbitrage
FROM offers
GROUP BY neg_risk_market_id, retrieve_time, n_markets
