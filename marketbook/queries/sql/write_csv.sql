SELECT * REPLACE (nullif(currency_pair, '') AS currency_pair, nullif(side, '') AS side) FROM type_spot
