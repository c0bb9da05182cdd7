SELECT asset, time_frame, spot, n_markets, score, label FROM sentiment_scores WHERE is_current
