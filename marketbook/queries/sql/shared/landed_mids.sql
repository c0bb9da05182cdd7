-- The mid of each landed spot pull whose last response has both sides.
SELECT currency_pair, retrieve_time, (max(price) FILTER (side = 'bid') + min(price) FILTER (side = 'ask')) / 2 AS mid
FROM extract_spot
WHERE depth_id IN (SELECT max(depth_id) FROM spot_depth GROUP BY currency_pair, retrieve_time)
GROUP BY ALL
HAVING mid IS NOT NULL
