SELECT nullif(COLUMNS(*), '')
FROM (SELECT question_id, question, description, end_date_iso, tags, rewards, tokens, token_token_id FROM markets_raw)
