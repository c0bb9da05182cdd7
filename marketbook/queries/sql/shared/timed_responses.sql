-- The distinct book responses with their time in milliseconds.
SELECT
    *,
    coalesce(
        list_min([try_cast(regexp_extract(level."timestamp", '^[0-9]+$') AS BIGINT)
            FOR level IN list_concat(bids, asks)]),
        try_cast(regexp_extract("timestamp", '^[0-9]+$') AS BIGINT)
    ) AS millis,
    round_even(millis / 1000, 0)::BIGINT AS timestamp_unix
FROM (SELECT DISTINCT ON (response_id) * FROM token_books)
