-- The assets that get a sentiment score, with their spot pairs.
SELECT *
FROM (VALUES ('Bitcoin', 'BTCUSDC'), ('Quorvane', 'QVNUSDC'), ('Tessaline', 'TSLNUSDC')) AS t(asset, currency_pair)
