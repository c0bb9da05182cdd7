-- Each spot pull with its mid rounded half up to cents.
SELECT *, round((bid_price::DECIMAL(24, 10) + ask_price::DECIMAL(24, 10)) * 0.5, 2)::DOUBLE AS price
FROM spot_mid_history
