SELECT
    question_id AS "Question ID", market_id AS "Market ID", question AS "Question", tags AS "Tags",
    printf('%.3f', yes_price) AS "Yes Price", printf('%.3f', no_price) AS "No Price",
    printf('%.2f%%', guaranteed_profit_percentage) AS "Guaranteed Profit %"
FROM arbitrage_opportunities
