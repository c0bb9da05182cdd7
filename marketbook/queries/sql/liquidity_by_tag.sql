WITH by_topic AS (
    SELECT * FROM topic_quotes
    UNION ALL BY NAME
    SELECT *, retrieve_time::DATE AS day FROM price_tracker ANTI JOIN topic_quotes USING (question_id)
),
members AS (
    SELECT *, 'tag_day' AS grain FROM by_topic
    UNION ALL BY NAME SELECT * EXCLUDE day, 'tag' AS grain FROM by_topic
    UNION ALL BY NAME SELECT *, retrieve_time::DATE AS day, 'day' AS grain FROM price_tracker
    UNION ALL BY NAME SELECT *, 'total' AS grain FROM price_tracker
)
SELECT
    grain, tag, day, count(*) AS n_quotes, count(DISTINCT question_id) AS n_markets,
    count(*) - count(market_spread) AS n_one_sided,
    coalesce(sum(bid_shares), 0) + coalesce(sum(ask_shares), 0) AS shares,
    median(market_spread) AS median_spread
FROM members
WHERE retrieve_time IS NOT NULL
GROUP BY ALL
