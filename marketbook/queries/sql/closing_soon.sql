SELECT * EXCLUDE tag_list FROM closing_markets
