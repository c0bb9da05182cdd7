WITH RECURSIVE links AS (
    SELECT condition_id AS one, neg_risk_market_id AS other FROM typed_markets
    UNION
    SELECT neg_risk_market_id, condition_id FROM typed_markets
),
reached AS (
    SELECT one AS id, one AS found FROM links WHERE one IS NOT NULL
    UNION
    SELECT id, other FROM reached JOIN links ON found = one WHERE other IS NOT NULL
)
SELECT
    question_id, min(question_id) OVER linked AS group_id, count(*) OVER linked AS group_size,
    count(*) FILTER (accepting_orders) OVER linked AS n_open
FROM typed_markets
LEFT JOIN (SELECT id, min(found) AS least_id FROM reached GROUP BY id)
    ON id = coalesce(condition_id, neg_risk_market_id)
WINDOW linked AS (PARTITION BY least_id, if(least_id IS NULL, question_id, NULL))
