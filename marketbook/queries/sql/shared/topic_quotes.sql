-- Each quote once per distinct lower-case tag of its market.
SELECT quote.*, quote.retrieve_time::DATE AS day, unnest(list_distinct([lower(tag) FOR tag IN tag_list])) AS tag
FROM price_tracker AS quote
JOIN typed_markets USING (question_id)
