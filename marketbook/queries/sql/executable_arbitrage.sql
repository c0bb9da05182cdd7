-- Every pair of levels is bought for as many shares as their stretches of the two depth curves overlap.
WITH asks AS MATERIALIZED (
    SELECT question_id, token_id = first_token AS is_first, depth_curve.*
    FROM (SELECT *, unnest([first_token, second_token]) AS token_id FROM binary_markets)
    JOIN depth_curve USING (token_id)
    WHERE side = 'ask'
),
matched AS (
    SELECT
        question_id, retrieve_time, one.price + other.price AS price,
        least(one.cum_shares, other.cum_shares) - greatest(one.cum_shares - one.shares, other.cum_shares - other.shares)
            AS overlap
    FROM asks AS one
    JOIN asks AS other USING (question_id, retrieve_time)
    WHERE one.is_first AND NOT other.is_first
)
SELECT
    question_id, retrieve_time, min(price) AS best_sum, sum(overlap) AS pairs, sum(overlap * price) AS cost,
    pairs - cost AS profit
FROM matched
WHERE overlap > 0 AND round(price, 6) < 1
GROUP BY ALL
