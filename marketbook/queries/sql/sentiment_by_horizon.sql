SELECT time_frame, spot, n_markets, bullish, bearish, score FROM sentiment_scores WHERE is_current AND asset = 'Bitcoin'
