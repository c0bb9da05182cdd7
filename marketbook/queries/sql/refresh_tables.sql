WITH facts(table_name, day, id, amount) AS (
    SELECT 'markets', NULL::DATE, question_id, accepting_orders::DOUBLE FROM typed_markets
    UNION ALL SELECT 'books', epoch_ms(retrieve_time * 1000)::DATE, token_id, shares FROM type_books
    UNION ALL SELECT 'spot', epoch_ms(retrieve_time * 1000)::DATE, currency_pair, volume FROM type_spot
    UNION ALL SELECT 'levels', retrieve_time::DATE, token_id, shares FROM order_levels
    UNION ALL SELECT 'quotes', retrieve_time::DATE, token_id, list_price FROM price_tracker
    UNION ALL SELECT 'arbitrage', retrieve_time::DATE, question_id, is_arbitrage FROM arbitrage_table
)
SELECT table_name, day, count(*) AS n_rows, count(DISTINCT id) AS n_ids, coalesce(sum(amount), 0) AS amount
FROM facts
GROUP BY ALL
