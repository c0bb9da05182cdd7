WITH pulls AS (
    SELECT *, lead(retrieve_time) OVER (PARTITION BY currency_pair ORDER BY retrieve_time) - retrieve_time AS pause
    FROM (SELECT DISTINCT currency_pair, retrieve_time FROM spot_depth)
)
SELECT
    pulls.currency_pair, min(pulls.retrieve_time) AS first_pull, ends.retrieve_time AS last_pull, count(*) AS n_pulls,
    ends.pause AS outage_seconds
FROM pulls
ASOF JOIN (SELECT * FROM pulls WHERE (pause < 3600) IS NOT TRUE) AS ends
    ON pulls.currency_pair = ends.currency_pair AND pulls.retrieve_time <= ends.retrieve_time
GROUP BY ALL
