-- Each asset's price questions in every snapshot, with their horizon from the report time and from the snapshot.
WITH worded AS (
    SELECT *, lower(question) AS words, lower(asset) AS name FROM arbitrage_table CROSS JOIN scored_assets
),
picked AS (
    SELECT
        *,
        contains(words, 'up or down') OR contains(words, 'purchase ' || name) AS ignored,
        [
            CASE
                WHEN ignored THEN 'Ignore'
                WHEN market_end_date < start + INTERVAL 7 DAY THEN 'Short-term'
                WHEN market_end_date < start + INTERVAL 31 DAY THEN 'Medium-term'
                ELSE 'Long-term'
            END
            FOR start IN [TIMESTAMP '2025-06-15 12:00:00', retrieve_time]
        ] AS frames
    FROM worded
    WHERE NOT regexp_matches(words, '[ap]m et') AND (
        regexp_matches(words, format('will the price of {0} be |{0} up or down|will {0}', name))
        OR contains(words, name) AND list_bool_or([
            contains(words, 'in ' || lower(monthname(make_date(2000, month, 1)))) FOR month IN range(1, 13)
        ])
    )
)
SELECT
    picked.*, frames[1] AS time_frame, frames[2] AS own_time_frame, if(ignored, 0, amount) AS target,
    retrieve_time = (SELECT max(retrieve_time) FROM arbitrage_table) AS is_latest
FROM picked
JOIN question_amounts USING (question_id)
