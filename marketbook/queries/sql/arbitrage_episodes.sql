WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY retrieve_time DESC) AS age FROM arbitrage_table),
flagged AS (
    SELECT *, age + dense_rank() OVER (PARTITION BY question_id ORDER BY retrieve_time) AS episode
    FROM numbered
    WHERE is_arbitrage = 1
)
SELECT
    question_id, min(retrieve_time) AS start_time, max(retrieve_time) AS end_time, count(DISTINCT age) AS n_snapshots,
    max((1 - (yes_price + no_price)) * 100) AS best_profit_pct, min(age) = 1 AS ongoing
FROM flagged
GROUP BY question_id, episode
