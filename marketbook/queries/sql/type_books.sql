SELECT token_id, market_id, asset_id, timestamp_unix, retrieve_time, side, hash, n_levels, shares, notional
FROM book_sides
