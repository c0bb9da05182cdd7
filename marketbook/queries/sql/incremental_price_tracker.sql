SELECT * EXCLUDE market_end_date FROM merged_quotes
