WITH steps AS (
    SELECT *, lag(timestamp_unix) OVER (PARTITION BY token_id, side ORDER BY timestamp_unix) AS prev_timestamp_unix
    FROM (SELECT DISTINCT token_id, lower(side) AS side, timestamp_unix FROM book_rows WHERE ladder IS NOT NULL)
    WHERE timestamp_unix IS NOT NULL AND side IN ('bid', 'ask')
    QUALIFY prev_timestamp_unix IS NOT NULL
),
sizes AS (
    SELECT token_id, lower(side) AS side, timestamp_unix AS time, price, max(size) AS size
    FROM book_entries
    GROUP BY ALL
),
compared AS (
    SELECT steps.*, price, max(size) FILTER (time = timestamp_unix) AS new,
        max(size) FILTER (time < timestamp_unix) AS old
    FROM (SELECT *, unnest([timestamp_unix, prev_timestamp_unix]) AS time FROM steps) AS ends
    JOIN steps USING (token_id, side, timestamp_unix)
    LEFT JOIN sizes USING (token_id, side, time)
    GROUP BY ALL
)
SELECT
    token_id, side, timestamp_unix, prev_timestamp_unix,
    count(new) FILTER (old IS NULL)::INTEGER AS n_added, count(old) FILTER (new IS NULL)::INTEGER AS n_removed,
    count(*) FILTER (old != new)::INTEGER AS n_resized,
    sum(greatest(coalesce(new, 0) - coalesce(old, 0), 0)) AS shares_added,
    sum(greatest(coalesce(old, 0) - coalesce(new, 0), 0)) AS shares_removed
FROM compared
GROUP BY ALL
