SELECT
    page_id, position, nullif(question_id, '') AS question_id,
    coalesce(to_json(tokens)::VARCHAR, '[]') AS tokens, coalesce(nullif(rewards, ''), '{}') AS rewards
FROM catalog_entries
