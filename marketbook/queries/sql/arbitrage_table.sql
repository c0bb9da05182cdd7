WITH quoted AS (
    SELECT question_id, retrieve_time, list_sort(list_distinct(list(outcome))) AS names
    FROM price_tracker
    GROUP BY ALL
)
SELECT
    question_id, market_id, retrieve_time, question, tags, market_end_date,
    concat_ws('|', names[1], names[2]) AS outcomes,
    max(ask_price) FILTER (lower(outcome) = lower(names[2])) AS yes_price,
    max(ask_price) FILTER (lower(outcome) = lower(names[1])) AS no_price,
    count(*) FILTER (lower(outcome) = lower(names[2])) AS yes_instances,
    count(*) FILTER (lower(outcome) = lower(names[1])) AS no_instances,
    ((yes_price + no_price < 1) IS TRUE)::INTEGER AS is_arbitrage
FROM price_tracker
JOIN quoted USING (question_id, retrieve_time)
JOIN (SELECT DISTINCT question_id, market_end_date FROM listed_tokens) USING (question_id)
WHERE len(names) < 3
GROUP BY ALL
