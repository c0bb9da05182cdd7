-- The current scores of every asset, and the Bitcoin scores of every snapshot.
WITH occasions AS (
    SELECT
        true AS is_current, asset, (SELECT max(retrieve_time) FROM arbitrage_table) AS retrieve_time,
        (SELECT price FROM spot_cents
            WHERE currency_pair = listed.currency_pair ORDER BY retrieve_time DESC LIMIT 1) AS spot
    FROM scored_assets AS listed
    UNION ALL
    SELECT false, 'Bitcoin', retrieve_time, price
    FROM (SELECT DISTINCT retrieve_time FROM arbitrage_table)
    ASOF LEFT JOIN (SELECT * FROM spot_cents WHERE currency_pair = 'BTCUSDC' AND mid IS NOT NULL) USING (retrieve_time)
),
weights AS (
    SELECT
        occasion.*, horizon.time_frame,
        if(spot > 0, count(target), NULL) AS n_markets,
        if(spot > 0, coalesce(sum((target - spot) / spot * 100 * yes_price) FILTER (target > spot), 0),
            NULL) AS bullish,
        if(spot > 0, coalesce(sum((spot - target) / spot * 100 * yes_price) FILTER (target < spot), 0), NULL) AS bearish
    FROM occasions AS occasion
    CROSS JOIN scored_horizons AS horizon
    LEFT JOIN asset_questions AS bet
        ON bet.asset = occasion.asset AND bet.retrieve_time = occasion.retrieve_time
        AND horizon.time_frame = if(is_current, bet.time_frame, bet.own_time_frame)
        AND yes_price IS NOT NULL AND target > 0 AND abs(target - spot) / spot * 100 >= smallest_move
    GROUP BY is_current, occasion.asset, occasion.retrieve_time, spot, horizon.time_frame
)
SELECT
    *,
    CASE
        WHEN bullish + bearish = 0 THEN 50
        WHEN spot > 0 THEN greatest(1, least(100, round_even(50 + 50 * (bullish - bearish) / (bullish + bearish), 0)))
    END::INTEGER AS score,
    CASE
        WHEN score < 15 THEN 'Strongly Bearish'
        WHEN score < 30 THEN 'Bearish'
        WHEN score < 45 THEN 'Slightly Bearish'
        WHEN score < 55 THEN 'Neutral'
        WHEN score < 70 THEN 'Slightly Bullish'
        WHEN score < 85 THEN 'Bullish'
        WHEN score <= 100 THEN 'Strongly Bullish'
    END AS label
FROM weights
