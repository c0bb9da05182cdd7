WITH records AS (SELECT *, record ->> 'question_id' AS question_id FROM landed_records WHERE question_id != ''),
added AS (
    SELECT unnest(json_keys(record)) AS field FROM records
    EXCEPT
    SELECT column_name FROM (DESCRIBE markets_raw)
),
winners AS (SELECT question_id, last(record ORDER BY line_id, position) AS record FROM records GROUP BY ALL)
SELECT
    question_id, field,
    CASE WHEN record IS NULL THEN 'kept' WHEN stored.question_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    CASE (record -> field)::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE record ->> field END AS value
FROM markets_raw AS stored
FULL JOIN winners USING (question_id)
CROSS JOIN added
