SELECT
    page_id, position, retrieve_time, nullif(entry.question_id, '') AS question_id,
    nullif(condition_id, '') AS condition_id, nullif(question, '') AS question, accepting_orders,
    encoded.accepting_order_timestamp, encoded.end_date_iso, tag_text AS tags, len(tokens)::INTEGER AS n_tokens
FROM catalog_entries AS entry
JOIN encode_market_times AS encoded USING (page_id, position)
WHERE ends >= retrieve_time AND has_tokens
