SELECT token_id, time_text AS timestamp_unix, side, action, retrieve_time, market_id, hash, n_levels, shares
FROM merged_sides
