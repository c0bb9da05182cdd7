SELECT
    currency_pair,
    try_cast(regexp_extract(retrieve_time, '^([0-9]+)(\.0+)?$', 1) AS BIGINT) AS retrieve_time,
    side,
    CASE WHEN isfinite(try_cast(price AS DOUBLE)) THEN price::DOUBLE END AS price,
    CASE WHEN isfinite(try_cast(volume AS DOUBLE)) THEN volume::DOUBLE END AS volume
FROM spot_raw
