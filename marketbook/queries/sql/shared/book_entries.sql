-- One row per valid entry of each stored ladder; the last one at each price.
WITH entries AS (
    SELECT
        * EXCLUDE ladder,
        try_cast(unnest(json_keys(ladder)) AS DOUBLE) AS price,
        try_cast(unnest(json_extract_string(ladder, '$.*')) AS DOUBLE) AS size,
        generate_subscripts(json_keys(ladder), 1) AS place
    FROM book_rows
)
SELECT * EXCLUDE place
FROM entries
WHERE isfinite(price) AND isfinite(size)
QUALIFY place = max(place) OVER (PARTITION BY token_id, time_text, side, price)
