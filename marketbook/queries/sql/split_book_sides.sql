SELECT response_id, token_id, timestamp_unix, side, count(price)::INTEGER AS n_levels, coalesce(sum(size), 0) AS shares
FROM (SELECT *, unnest(['bid', 'ask']) AS side FROM usable_responses)
LEFT JOIN response_levels USING (response_id, side)
GROUP BY ALL
