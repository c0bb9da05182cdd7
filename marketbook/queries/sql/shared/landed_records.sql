-- One row per market object of each distinct catalog line.
WITH pages AS (
    SELECT DISTINCT line_id, json_extract(document, '$.data[*]') AS records FROM landed_documents WHERE feed = 'catalog'
)
SELECT *
FROM (SELECT line_id, unnest(records) AS record, generate_subscripts(records, 1) AS position FROM pages)
WHERE json_type(record) = 'OBJECT'
