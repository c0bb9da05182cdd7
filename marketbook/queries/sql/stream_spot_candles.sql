SELECT
    currency_pair, date_trunc('hour', epoch_ms(retrieve_time * 1000)) AS hour_start,
    first(mid ORDER BY retrieve_time) AS open, max(mid) AS high, min(mid) AS low,
    last(mid ORDER BY retrieve_time) AS close, count(*) AS n_pulls
FROM landed_mids
GROUP BY ALL
