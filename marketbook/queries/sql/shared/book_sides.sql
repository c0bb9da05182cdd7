-- The book sides with the totals and extremes of their ladders.
WITH totals AS (
    SELECT
        token_id, time_text, side, count(*) AS n, sum(size) AS sizes, sum(price * size) AS worth,
        min(price) AS lowest, max(price) AS highest, min(size) AS smallest
    FROM book_entries
    GROUP BY ALL
)
SELECT
    book_rows.*, lowest, highest, smallest, sizes,
    CASE WHEN ladder IS NOT NULL THEN coalesce(n, 0)::INTEGER END AS n_levels,
    CASE WHEN ladder IS NOT NULL THEN coalesce(sizes, 0) END AS shares,
    CASE WHEN ladder IS NOT NULL THEN coalesce(worth, 0) END AS notional
FROM book_rows
LEFT JOIN totals USING (token_id, time_text, side)
