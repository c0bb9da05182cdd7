WITH orders AS (
    SELECT *,
        if(round(cum_shares - shares, 6) < order_size, least(shares, order_size - (cum_shares - shares)), NULL) AS taken
    FROM depth_curve
    CROSS JOIN (VALUES (100), (1000), (10000)) AS sizes(order_size)
)
SELECT
    token_id, retrieve_time, side, order_size, sum(taken) AS filled, sum(taken * price) / sum(taken) AS avg_price,
    arg_min(price, level) AS best_price, arg_max(price, level) FILTER (taken IS NOT NULL) AS worst_price,
    round(sum(shares), 6) >= order_size AS complete
FROM orders
GROUP BY token_id, retrieve_time, side, order_size
