SELECT
    epoch_ms(pull * 1000) AS retrieve_time, count(*) AS n_sides, count(DISTINCT token_id) AS n_tokens,
    n_tokens * 100 / lag(n_tokens) OVER (ORDER BY pull) - 100 AS token_change_pct,
    (pull - lag(pull) OVER (ORDER BY pull)) / 3600 AS hours_since_previous,
    if(hours_since_previous >= 36, floor((hours_since_previous - 12) / 24), 0)::BIGINT AS n_missed
FROM (SELECT token_id, retrieve_time AS pull FROM book_rows WHERE retrieve_time IS NOT NULL)
GROUP BY pull
