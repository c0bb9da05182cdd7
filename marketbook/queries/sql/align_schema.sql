WITH tokens AS (SELECT line_id, position, unnest(json_extract(record, '$.tokens[*]')) AS token FROM landed_records),
fields AS (
    SELECT line_id, position, unnest(json_keys(record)) AS column_name, unnest(json_type(record, '$.*')) AS kind
    FROM landed_records
    UNION ALL
    SELECT line_id, position, 'token_' || unnest(json_keys(token)), unnest(json_type(token, '$.*')) FROM tokens
),
cells AS (SELECT line_id, position, column_name, bool_or(kind != 'NULL') AS filled FROM fields GROUP BY ALL)
SELECT
    column_name, row_number() OVER (ORDER BY column_name)::INTEGER AS ordinal,
    (SELECT count(*) FROM landed_records) - count(*) AS n_absent,
    count(*) FILTER (NOT filled) AS n_null, count(*) FILTER (filled) AS n_filled
FROM cells
GROUP BY column_name
