SELECT retrieve_time, token.token_id, count(DISTINCT nullif(question_id, '')) AS n_markets
FROM (SELECT *, unnest(tokens) AS token FROM catalog_entries
    WHERE ends >= retrieve_time AND accepting_orders AND on_topic)
WHERE token.token_id != ''
GROUP BY ALL
