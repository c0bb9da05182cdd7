SELECT question_id, retrieve_time, coalesce(string_agg(DISTINCT outcome, '|' ORDER BY outcome), '') AS outcomes
FROM best_ask_per_outcome
GROUP BY ALL
