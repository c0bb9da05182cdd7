WITH facts(table_name, day, id, amount) AS (
    SELECT 'markets_raw', epoch_ms(end_date_iso * 1000000)::DATE, question_id, accepting_orders::DOUBLE
    FROM load_markets
    UNION ALL SELECT 'books_raw', epoch_ms(retrieve_time * 1000)::DATE, token_id, shares FROM load_books
    UNION ALL SELECT 'spot_raw', epoch_ms(retrieve_time * 1000)::DATE, currency_pair, volume FROM load_spot
)
SELECT table_name, day, count(*) AS n_rows, count(DISTINCT id) AS n_ids, coalesce(sum(amount), 0) AS amount
FROM facts
GROUP BY ALL
