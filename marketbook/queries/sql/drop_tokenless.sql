SELECT page_id, position, question_id FROM catalog_entries WHERE has_tokens
