WITH usable AS (
    SELECT DISTINCT line_id, feed, document FROM landed_documents ANTI JOIN quarantine_bad_lines USING (line_id)
),
places(feed, place, path, declared) AS (
    VALUES
    ('catalog', 'document', '$', 'retrieve_time next_cursor data'),
    ('catalog', 'market', '$.data[*]', (
        SELECT string_agg(column_name, ' ') FROM (DESCRIBE markets_raw) WHERE NOT starts_with(column_name, 'token_')
    )),
    ('catalog', 'token', '$.data[*].tokens[*]', 'token_id outcome price winner'),
    ('book', 'document', '$', 'retrieve_time token_id market asset_id timestamp hash bids asks'),
    ('book', 'level', '$.bids[*]', 'price size timestamp'),
    ('book', 'level', '$.asks[*]', 'price size timestamp'),
    ('spot', 'document', '$', 'retrieve_time currency_pair bids asks')
),
objects AS (
    SELECT line_id, feed, place, declared, unnest(CASE path
        WHEN '$' THEN [document]
        WHEN '$.data[*]' THEN json_extract(document, '$.data[*]')
        WHEN '$.data[*].tokens[*]' THEN json_extract(document, '$.data[*].tokens[*]')
        WHEN '$.bids[*]' THEN json_extract(document, '$.bids[*]')
        ELSE json_extract(document, '$.asks[*]')
    END) AS object
    FROM usable
    JOIN places USING (feed)
),
members AS (
    SELECT line_id, feed, place, declared, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT
    feed, place, field, count(*) AS n_objects, min(line_id) AS first_line_id,
    array_to_string(list_sort(list(DISTINCT CASE
        WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
    END)), '|') AS json_types
FROM members
WHERE NOT list_contains(string_split(declared, ' '), field)
GROUP BY feed, place, field
