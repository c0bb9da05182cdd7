WITH pulls AS (
    SELECT
        question_id, retrieve_time,
        struct_pack(question, tags := tag_text, end_date_iso, accepting_orders, closed) AS state
    FROM catalog_entries
    WHERE question_id != ''
    QUALIFY row_number() OVER (PARTITION BY question_id, retrieve_time ORDER BY page_id DESC, position DESC) = 1
),
starts AS (
    SELECT * FROM pulls QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY question_id ORDER BY retrieve_time)
),
spans AS (
    SELECT
        question_id, row_number() OVER in_time::INTEGER AS version, retrieve_time AS valid_from,
        lead(retrieve_time) OVER in_time AS valid_to, state
    FROM starts
    WINDOW in_time AS (PARTITION BY question_id ORDER BY retrieve_time)
)
SELECT
    question_id, version, valid_from, valid_to,
    (
        SELECT count(*)
        FROM pulls
        WHERE question_id = spans.question_id AND retrieve_time >= valid_from
            AND (retrieve_time >= valid_to) IS NOT TRUE
    ) AS n_pulls,
    state.*
FROM spans
