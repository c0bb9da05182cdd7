SELECT question_id, question, if(regexp_matches(lower(question), 'up or down|purchase bitcoin'), 0, amount) AS target
FROM question_amounts
