WITH winners AS (
    SELECT *
    FROM catalog_entries
    WHERE ends >= retrieve_time AND has_tokens AND question_id != ''
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY retrieve_time DESC, page_id DESC, position DESC) = 1
)
SELECT
    question_id,
    if(question_id IN (SELECT question_id FROM markets_raw), 'updated', 'inserted') AS action,
    CASE WHEN question NOT IN ('', 'nan', 'N/A') THEN question END AS question,
    CASE WHEN description NOT IN ('', 'nan', 'N/A') THEN description END AS description,
    accepting_orders, closed, floor(ends / 1000)::BIGINT AS end_date_iso, minimum_order_size, tag_text AS tags,
    len(tokens)::INTEGER AS n_tokens
FROM winners
UNION ALL
SELECT
    question_id, 'kept', question, description, accepting_orders, closed, end_date_iso, minimum_order_size, tag_text,
    len(tokens)::INTEGER
FROM typed_markets
ANTI JOIN winners USING (question_id)
