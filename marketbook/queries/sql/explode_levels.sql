SELECT token_id, timestamp_unix, side, price, size AS shares FROM book_entries
