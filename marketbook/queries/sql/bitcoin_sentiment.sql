SELECT time_frame, n_markets, bullish, bearish, score, label FROM sentiment_scores
WHERE is_current AND asset = 'Bitcoin'
