WITH texts(table_name, column_name, items) AS (
    SELECT 'markets_raw', 'accepting_order_timestamp', list(accepting_order_timestamp) FROM markets_raw
    UNION ALL SELECT 'markets_raw', 'end_date_iso', list(end_date_iso) FROM markets_raw
    UNION ALL SELECT 'markets_raw', 'maker_base_fee', list(maker_base_fee) FROM markets_raw
    UNION ALL SELECT 'markets_raw', 'taker_base_fee', list(taker_base_fee) FROM markets_raw
    UNION ALL SELECT 'markets_raw', 'minimum_order_size', list(minimum_order_size) FROM markets_raw
    UNION ALL SELECT 'markets_raw', 'seconds_delay', list(seconds_delay) FROM markets_raw
    UNION ALL SELECT 'books_raw', 'token_id', list(token_id) FROM books_raw
    UNION ALL SELECT 'books_raw', 'asset_id', list(asset_id) FROM books_raw
    UNION ALL SELECT 'books_raw', 'timestamp_unix', list(timestamp_unix) FROM books_raw
    UNION ALL SELECT 'books_raw', 'retrieve_time', list(retrieve_time) FROM books_raw
    UNION ALL SELECT 'spot_raw', 'retrieve_time', list(retrieve_time) FROM spot_raw
),
numbers AS (
    SELECT *, coalesce([item::BIGNUM FOR item IN items IF regexp_full_match(item, '[0-9]+')], []) AS whole FROM texts
)
SELECT
    table_name, column_name, len(whole) AS n_values, list_max(whole)::VARCHAR AS max_value,
    len([number FOR number IN whole IF number > '9223372036854775807'::BIGNUM]) AS n_over, n_over > 0 AS overflows
FROM numbers
