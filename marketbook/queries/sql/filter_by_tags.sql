SELECT page_id, position, question_id, tag_text AS tags FROM catalog_entries WHERE on_topic
