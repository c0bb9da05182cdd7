SELECT question_id, market_id, retrieve_time, own_time_frame AS time_frame FROM asset_questions WHERE asset = 'Bitcoin'
