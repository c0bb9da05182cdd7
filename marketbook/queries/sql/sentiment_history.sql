SELECT retrieve_time, time_frame, spot, n_markets, bullish, bearish, score FROM sentiment_scores WHERE NOT is_current
