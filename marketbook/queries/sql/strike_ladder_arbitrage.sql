WITH offers AS (
    SELECT
        question_id, question, market_id, retrieve_time, market_end_date, outcome, winner, token_id, asset_id,
        min(price) FILTER (lower(side) = 'ask') AS ask
    FROM order_levels
    WHERE shares > 0
    GROUP BY ALL
),
yes_or_no AS (
    SELECT question_id, retrieve_time
    FROM offers
    GROUP BY question_id, retrieve_time
    HAVING list_sort(list_distinct(list(outcome))) = ['No', 'Yes']
),
both_asks AS (
    SELECT
        question_id, question, market_id, retrieve_time, market_end_date,
        max(ask) FILTER (outcome = 'Yes') AS yes_price, max(ask) FILTER (outcome = 'No') AS no_price
    FROM offers
    SEMI JOIN yes_or_no USING (question_id, retrieve_time)
    GROUP BY ALL
),
split AS (
    SELECT
        *,
        unnest(regexp_extract(
            lower(question), '(?s)(.*?)be greater than \$([0-9,]+)(k?)(.*)', ['head', 'digits', 'suffix', 'tail']
        ))
    FROM both_asks
),
strikes AS MATERIALIZED (
    SELECT *, try_cast(replace(digits, ',', '') || if(suffix = 'k', '000', '') AS BIGINT) AS strike
    FROM split
    WHERE strike > 0 AND NOT regexp_matches(tail, '^([a-z]|\.[0-9])')
)
SELECT
    retrieve_time, market_end_date,
    low.question_id AS yes_question_id, low.strike AS yes_strike, low.yes_price,
    high.question_id AS no_question_id, high.strike AS no_strike, high.no_price,
    (1 - (low.yes_price + high.no_price)) * 100 AS profit_pct
FROM strikes AS low
JOIN strikes AS high USING (retrieve_time, market_end_date, head, tail)
WHERE low.strike < high.strike AND round(low.yes_price + high.no_price, 6) < 1
QUALIFY row_number() OVER (
    PARTITION BY retrieve_time, market_end_date, head, tail, high.strike
    ORDER BY high.no_price, high.question_id, low.yes_price, low.strike, low.question_id
) = 1
