WITH headlines(report, title, value, shown) AS (
    SELECT 'sentiment', time_frame, score::DOUBLE, label FROM bitcoin_sentiment
    UNION ALL
    SELECT
        'arbitrage', question, guaranteed_profit_percentage,
        printf('%.3f %.3f %.2f%%', yes_price, no_price, guaranteed_profit_percentage)
    FROM arbitrage_opportunities
    UNION ALL SELECT view, question, if(view = 'absolute', price_change, pct_change), outcome FROM top_movers
    UNION ALL SELECT 'spreads', question, spread_pct, outcome FROM widest_spreads
    UNION ALL
    SELECT 'closing', question, hours_until_close, strftime(market_end_date, '%Y-%m-%d %H:%M:%S UTC') FROM closing_soon
)
SELECT *, (SELECT label FROM last_refresh) AS refreshed FROM headlines
