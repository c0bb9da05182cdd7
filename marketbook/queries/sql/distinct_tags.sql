SELECT tag, row_number() OVER (ORDER BY tag)::INTEGER AS ordinal, count(*) AS n_markets
FROM (SELECT unnest(list_distinct(tag_list)) AS tag FROM closing_markets)
GROUP BY tag
