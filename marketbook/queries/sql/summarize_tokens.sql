SELECT
    page_id, position, question_id,
    coalesce(array_to_string([coalesce(t.token_id, 'N/A') FOR t IN tokens], ', '), '') AS token_token_id,
    coalesce(array_to_string([coalesce(t.outcome, 'N/A') FOR t IN tokens], ', '), '') AS token_outcome,
    coalesce(array_to_string([coalesce(t.price::VARCHAR, 'N/A') FOR t IN tokens], ', '), '') AS token_price,
    coalesce(array_to_string([coalesce(['False', 'True'][t.winner::INTEGER + 1], 'N/A') FOR t IN tokens], ', '), '')
        AS token_winner
FROM catalog_entries
