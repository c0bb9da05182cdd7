SELECT question_id, retrieve_time, outcome, outcomes
FROM best_ask_per_outcome
JOIN outcome_sets USING (question_id, retrieve_time)
