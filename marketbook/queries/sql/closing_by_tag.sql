SELECT unnest(if(len(tag_list) > 0, tag_list, [NULL])) AS tag, question, market_end_date, hours_until_close
FROM closing_markets
