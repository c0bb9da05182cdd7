SELECT response_id, token_id, millis AS book_millis FROM timed_responses
