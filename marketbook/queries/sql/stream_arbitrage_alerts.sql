SELECT
    question_id, retrieve_time,
    min(ask_price) FILTER (token_id = first_token) AS first_ask,
    min(ask_price) FILTER (token_id = second_token) AS second_ask,
    (1 - (first_ask + second_ask)) * 100 AS profit_pct
FROM (SELECT *, unnest([first_token, second_token]) AS token_id FROM binary_markets)
JOIN pull_quotes USING (token_id)
GROUP BY question_id, retrieve_time
HAVING round(first_ask + second_ask, 6) < 1
