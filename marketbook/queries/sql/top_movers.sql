WITH measured AS (
    SELECT 'gainers' AS view, round(pct_change, 9) AS measure, * FROM token_movers WHERE measure > 0
    UNION ALL SELECT 'losers', -round(pct_change, 9) AS measure, * FROM token_movers WHERE measure > 0
    UNION ALL SELECT 'absolute', round(abs(price_change), 9), * FROM token_movers
)
SELECT
    view, row_number() OVER (PARTITION BY view ORDER BY measure DESC, token_id)::INTEGER AS rank,
    token_id, question, outcome, current_price, prev_list_price, price_change, pct_change
FROM measured
QUALIFY rank <= 5
