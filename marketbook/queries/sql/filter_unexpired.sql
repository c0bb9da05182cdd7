SELECT page_id, position, question_id, end_date_iso FROM catalog_entries WHERE ends >= retrieve_time
