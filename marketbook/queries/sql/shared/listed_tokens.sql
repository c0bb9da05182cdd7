-- One row per entry of each market's token list.
SELECT
    question_id, position::INTEGER AS position, token.token_id, token.outcome, token.price,
    token.winner::VARCHAR AS winner, question, tag_text AS tags, tag_list, accepting_orders,
    epoch_ms(end_date_iso * 1000000) AS market_end_date,
    count(*) OVER (PARTITION BY question_id) AS n_tokens,
    count(*) FILTER (token.winner) OVER (PARTITION BY question_id) AS n_winners
FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM typed_markets)
