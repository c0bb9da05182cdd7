SELECT * EXCLUDE (tag_list, n_tokens, n_winners) FROM listed_tokens
