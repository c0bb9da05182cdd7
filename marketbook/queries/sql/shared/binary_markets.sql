-- The markets that list exactly two different tokens.
SELECT question_id, one.token_id AS first_token, other.token_id AS second_token
FROM listed_tokens AS one
JOIN listed_tokens AS other USING (question_id)
WHERE one.n_tokens = 2 AND one.position = 1 AND other.position = 2 AND one.token_id != other.token_id
