WITH measured AS (
    SELECT *, market_spread AS spread, market_spread / nullif(list_price, 0) * 100 AS spread_pct
    FROM price_tracker
    QUALIFY market_spread IS NOT NULL AND retrieve_time = max(retrieve_time) OVER ()
)
SELECT
    row_number() OVER (
        ORDER BY round(spread_pct, 9) DESC, token_id, question_id, outcome, winner, market_id, asset_id
    )::INTEGER AS rank,
    token_id, question, outcome, tags, ask_price, bid_price, spread, spread_pct, bid_shares, ask_shares
FROM measured
QUALIFY rank <= 10
