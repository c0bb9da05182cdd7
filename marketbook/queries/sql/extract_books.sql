SELECT
    response_id, side, token_id, nullif(market, '') AS market, nullif(asset_id, '') AS asset_id, timestamp_unix,
    retrieve_time, nullif(hash, '') AS hash, count(price)::INTEGER AS n_levels,
    coalesce(sum(size), 0) AS shares, coalesce(sum(price * size), 0) AS notional
FROM (SELECT *, unnest(['bid', 'ask']) AS side FROM usable_responses)
SEMI JOIN open_token_ids USING (retrieve_time, token_id)
LEFT JOIN response_levels USING (response_id, side)
GROUP BY ALL
