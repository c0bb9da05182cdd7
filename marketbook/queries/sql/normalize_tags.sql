SELECT question_id, len(tag_list)::INTEGER AS n_tags, tag_text AS tags FROM typed_markets
