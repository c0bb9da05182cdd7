SELECT
    retrieve_time, neg_risk, count(*) AS n_quotes, count(DISTINCT question_id) AS n_markets,
    avg(list_price) AS mean_price, count(DISTINCT question_id) FILTER (is_arbitrage = 1) AS n_flagged
FROM price_tracker
JOIN typed_markets USING (question_id)
LEFT JOIN (SELECT question_id, retrieve_time, max(is_arbitrage) AS is_arbitrage FROM arbitrage_table GROUP BY ALL)
    USING (question_id, retrieve_time)
WHERE retrieve_time IS NOT NULL
GROUP BY ALL
