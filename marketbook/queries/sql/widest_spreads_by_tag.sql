WITH widths AS (
    SELECT tag, retrieve_time, token_id, max(market_spread / list_price * 100) AS spread_pct
    FROM topic_quotes
    WHERE retrieve_time IS NOT NULL AND list_price != 0
    GROUP BY ALL
)
SELECT
    tag, retrieve_time,
    row_number() OVER (PARTITION BY tag, retrieve_time ORDER BY round(spread_pct, 9) DESC, token_id)::INTEGER AS rank,
    token_id, spread_pct
FROM widths
QUALIFY rank <= 10
