WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY retrieve_time DESC) AS age FROM price_tracker WHERE retrieve_time IS NOT NULL
),
best AS (
    SELECT * FROM aged
    QUALIFY row_number() OVER (PARTITION BY token_id, age ORDER BY list_price DESC, question_id, outcome) = 1
)
SELECT
    token_id, newer.question_id, newer.question, newer.tags, newer.outcome,
    newer.list_price AS current_price, older.list_price AS prev_list_price,
    current_price - prev_list_price AS price_change, price_change / nullif(prev_list_price, 0) * 100 AS pct_change
FROM best AS newer
JOIN best AS older USING (token_id)
WHERE newer.age = 1 AND older.age = 2 AND price_change IS NOT NULL
