-- One row per non-null entry of each distinct catalog page, with the tests that select markets.
WITH entries AS (
    SELECT page_id, retrieve_time, unnest(data) AS market, generate_subscripts(data, 1)::INTEGER AS position
    FROM (SELECT DISTINCT ON (page_id) * FROM catalog_pages)
),
fields AS (SELECT page_id, retrieve_time, position, market.* FROM entries WHERE market IS NOT NULL)
SELECT
    *,
    CASE WHEN tags IS NOT NULL THEN coalesce(list_aggregate(tags, 'string_agg', '|'), '') END AS tag_text,
    epoch(try_strptime(regexp_extract(end_date_iso, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
        '%Y-%m-%dT%H:%M:%SZ')) AS ends,
    coalesce(len([token FOR token IN tokens IF token.token_id IS DISTINCT FROM '']) > 0, false) AS has_tokens,
    coalesce(len([tag FOR tag IN tags IF lower(tag) IN ('sports', 'bitcoin', 'crypto')]) > 0, false) AS on_topic
FROM fields
