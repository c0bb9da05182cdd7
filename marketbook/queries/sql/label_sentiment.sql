SELECT retrieve_time, time_frame, score, label FROM sentiment_scores WHERE NOT is_current
