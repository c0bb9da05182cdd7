WITH zoned AS (
    SELECT
        page_id, position, question_id,
        regexp_replace(
            regexp_replace(COLUMNS(['accepting_order_timestamp', 'end_date_iso']), '^[-\d]{10}$', '\0T00:00:00'),
            '[T ][\d:.]+$', '\0Z'
        )
    FROM catalog_entries
)
SELECT
    page_id, position, question_id,
    floor(epoch(try_cast(COLUMNS(['accepting_order_timestamp', 'end_date_iso']) AS TIMESTAMPTZ)) / 1000)::BIGINT
FROM zoned
