WITH texts AS (UNPIVOT markets_raw ON COLUMNS(* EXCLUDE question_id) INTO NAME column_name VALUE raw_value),
missing AS (
    SELECT question_id, COLUMNS(* EXCLUDE question_id) IS NULL
    FROM (SELECT * EXCLUDE (tag_list, tag_text), tag_list AS tags FROM typed_markets)
)
SELECT question_id, column_name, raw_value
FROM texts
JOIN (UNPIVOT missing ON COLUMNS(* EXCLUDE question_id) INTO NAME column_name VALUE is_null)
    USING (question_id, column_name)
WHERE is_null AND raw_value NOT IN ('', 'nan', 'N/A')
