-- The fit at a target is the least, over the runs' starts, of the greatest mean of a run of targets that includes it.
WITH points AS (
    SELECT market_end_date, target, count(*) AS n_markets, avg(yes_price) AS quoted
    FROM asset_questions
    WHERE is_latest AND asset = 'Bitcoin' AND contains(words, 'be greater than $') AND yes_price IS NOT NULL
        AND target > 0
    GROUP BY ALL
),
runs AS (
    SELECT
        market_end_date, low.target AS low, high.target AS high,
        sum(high.n_markets * high.quoted) OVER so_far / sum(high.n_markets) OVER so_far AS mean
    FROM points AS low
    JOIN points AS high USING (market_end_date)
    WHERE low.target <= high.target
    WINDOW so_far AS (PARTITION BY market_end_date, low.target ORDER BY high.target)
),
peaks AS (
    SELECT points.*, low, max(mean) AS peak
    FROM points
    JOIN runs USING (market_end_date)
    WHERE target BETWEEN low AND high
    GROUP BY ALL
)
SELECT market_end_date, target, n_markets, quoted, min(peak) AS fitted FROM peaks GROUP BY ALL
