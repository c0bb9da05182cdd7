WITH mids AS (SELECT retrieve_time, mid FROM spot_mid_history WHERE currency_pair = 'BTCUSDC' AND mid > 0),
observations AS (
    SELECT token_id, later.mid / earlier.mid - 1 AS x, mid_change AS y
    FROM token_price_history AS quote
    ASOF JOIN mids AS earlier ON quote.prev_time >= earlier.retrieve_time
    ASOF JOIN mids AS later ON quote.retrieve_time >= later.retrieve_time
    WHERE mid_change IS NOT NULL
        AND token_id IN (SELECT token_id FROM listed_tokens WHERE 'bitcoin' IN [lower(tag) FOR tag IN tag_list])
)
SELECT
    token_id, count(*) AS n_obs,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
    CASE WHEN count(DISTINCT x) > 1 AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM observations
GROUP BY token_id
HAVING n_obs >= 3
