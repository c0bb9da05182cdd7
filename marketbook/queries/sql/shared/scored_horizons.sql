-- The horizons, with the smallest move in percent that counts in each.
SELECT * FROM (VALUES ('Short-term', 0.25), ('Medium-term', 0.5), ('Long-term', 2)) AS t(time_frame, smallest_move)
