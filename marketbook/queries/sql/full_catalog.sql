WITH classified AS (
    SELECT
        *,
        CASE
            WHEN ends IS NULL THEN 'bad_date'
            WHEN ends < retrieve_time THEN 'expired'
            WHEN NOT has_tokens THEN 'tokenless'
            WHEN accepting_orders IS NOT TRUE THEN 'not_open'
            WHEN NOT on_topic THEN 'off_topic'
            ELSE 'wanted'
        END AS finding
    FROM catalog_entries
    WHERE question_id != ''
)
SELECT
    question_id, last(question ORDER BY retrieve_time, page_id, position) AS question,
    min(retrieve_time) AS first_seen, max(retrieve_time) AS last_seen, count(DISTINCT retrieve_time) AS n_pulls,
    last(finding ORDER BY retrieve_time, page_id, position) AS status
FROM classified
GROUP BY question_id
