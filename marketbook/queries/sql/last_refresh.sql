SELECT *, greatest(market_time, spot_time) AS refreshed_at, strftime(refreshed_at, '%Y-%m-%d %H:%M:%S UTC') AS label
FROM (
    SELECT (SELECT max(retrieve_time) FROM arbitrage_table) AS market_time,
        (SELECT orderbook_ts FROM spot_mid) AS spot_time
)
