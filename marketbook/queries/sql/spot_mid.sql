SELECT retrieve_time AS orderbook_ts, bid_price, ask_price, price
FROM spot_cents
WHERE currency_pair = 'BTCUSDC'
QUALIFY retrieve_time = max(retrieve_time) OVER ()
