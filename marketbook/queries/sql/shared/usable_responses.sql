-- The distinct book responses that have a side and a time.
SELECT * FROM timed_responses WHERE millis IS NOT NULL AND (bids IS NOT NULL OR asks IS NOT NULL)
