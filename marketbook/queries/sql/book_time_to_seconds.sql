SELECT response_id, token_id, timestamp_unix FROM timed_responses
