WITH whole_books AS (
    SELECT
        token_id, timestamp_unix, max(greatest(timestamp_unix, retrieve_time)) AS seen,
        max(highest) FILTER (lower(side) = 'bid') AS bid_price, min(lowest) FILTER (lower(side) = 'ask') AS ask_price
    FROM book_sides
    WHERE timestamp_unix IS NOT NULL AND retrieve_time IS NOT NULL AND lower(side) IN ('bid', 'ask')
    GROUP BY ALL
),
days AS (
    SELECT token_id, unnest(generate_series(min(timestamp_unix) // 86400, max(seen) // 86400)) * 86400 AS midnight
    FROM whole_books
    GROUP BY token_id
)
SELECT
    days.token_id, epoch_ms(midnight * 1000)::DATE AS day, epoch_ms(timestamp_unix * 1000) AS book_time,
    bid_price, ask_price, (bid_price + ask_price) / 2 AS mid, timestamp_unix < midnight AS carried
FROM days
ASOF JOIN whole_books ON days.token_id = whole_books.token_id AND midnight + 86400 > timestamp_unix
