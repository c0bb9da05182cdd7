-- The price named in each market's question, whatever kind of question it is.
WITH found AS (
    SELECT
        question_id, question, lower(question) AS words,
        nullif(regexp_extract(question, '\$\s?([0-9,]+K?)', 1), '') AS first_amount,
        nullif(regexp_extract(words, 'less than \$([0-9,]+k?)', 1), '') AS ceiling,
        nullif(regexp_extract(words, 'greater than \$([0-9,]+k?)', 1), '') AS floor,
        regexp_extract(words, 'between \$([0-9,]+k?) and \$([0-9,]+k?)', ['low', 'high']) AS band
    FROM typed_markets
),
ruled AS (
    SELECT
        question_id, question,
        CASE
            WHEN regexp_matches(words, '(dip to|reach) \$') AND first_amount IS NOT NULL
                THEN {'amounts': [lower(first_amount)], 'shift': 0}
            WHEN contains(words, 'be less than $') AND ceiling IS NOT NULL THEN {'amounts': [ceiling], 'shift': -1}
            WHEN contains(words, 'be greater than $') AND floor IS NOT NULL THEN {'amounts': [floor], 'shift': 1}
            WHEN contains(words, 'be between $') AND band.low != '' THEN {'amounts': [band.low, band.high], 'shift': 0}
        END AS rule,
        [
            try_cast(nullif(translate(amount, ',k', ''), '') || if(suffix(amount, 'k'), '000', '') AS BIGINT)::HUGEINT
            FOR amount IN rule['amounts']
        ] AS dollars
    FROM found
)
SELECT question_id, question, coalesce(try_cast((dollars[1] + dollars[-1]) // 2 + rule.shift AS BIGINT), -1) AS amount
FROM ruled
