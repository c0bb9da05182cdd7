WITH keyed(table_name, parts) AS (
    SELECT 'markets', [question_id] FROM typed_markets
    UNION ALL SELECT 'books', [token_id, timestamp_unix::VARCHAR, side] FROM type_books
    UNION ALL SELECT 'spot', [currency_pair, retrieve_time::VARCHAR, side, (price + 0)::VARCHAR] FROM type_spot
    UNION ALL SELECT 'levels', [
        question_id, token_id, orderbook_timestamp::VARCHAR, retrieve_time::VARCHAR, side,
        (price + 0)::VARCHAR, (shares + 0)::VARCHAR
    ] FROM order_levels
    UNION ALL SELECT 'quotes', [question_id, token_id, retrieve_time::VARCHAR] FROM price_tracker
    UNION ALL SELECT 'arbitrage', [question_id, retrieve_time::VARCHAR] FROM arbitrage_table
),
verdicts(table_name, rule, failed) AS (
    SELECT table_name, 'null_key', list_count(parts) < len(parts) FROM keyed
    UNION ALL
    SELECT table_name, 'repeated_key',
        list_count(parts) = len(parts) AND count(*) OVER (PARTITION BY table_name, parts) > 1
    FROM keyed
    UNION ALL
    SELECT 'markets', 'shared_condition', count(condition_id) OVER (PARTITION BY condition_id) > 1 FROM typed_markets
    UNION ALL
    SELECT 'quotes', 'shared_token', count(DISTINCT [question_id, outcome]) OVER (PARTITION BY token_id) > 1
    FROM price_tracker
    UNION ALL
    SELECT 'arbitrage', 'bad_instances', yes_instances != 1 OR no_instances != 1 FROM arbitrage_table
),
rules(table_name, rule) AS (
    SELECT name, unnest(['null_key', 'repeated_key'])
    FROM (VALUES ('markets'), ('books'), ('spot'), ('levels'), ('quotes'), ('arbitrage')) AS names(name)
    UNION ALL
    VALUES ('markets', 'shared_condition'), ('quotes', 'shared_token'), ('arbitrage', 'bad_instances')
)
SELECT table_name, rule, count(failed) AS n_rows, count(*) FILTER (failed) AS n_failed
FROM rules
LEFT JOIN verdicts USING (table_name, rule)
GROUP BY ALL
