-- The markets of the newest snapshot that end after the report time, with their tag lists.
SELECT
    level.question, tags, market_end_date, min(tag_list) AS tag_list,
    (epoch(market_end_date) - epoch(TIMESTAMP '2025-06-15 12:00:00')) / 3600 AS hours_until_close
FROM (SELECT * FROM order_levels QUALIFY retrieve_time = max(retrieve_time) OVER ()) AS level
JOIN typed_markets USING (question_id)
WHERE hours_until_close > 0
GROUP BY ALL
