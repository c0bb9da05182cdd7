-- The raw markets with their types.
WITH cleaned AS (
    SELECT question_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE question_id), ''), 'nan'), 'N/A') FROM markets_raw
)
SELECT
    question_id, condition_id, description, fpmm, game_start_time, icon, image, market_slug, neg_risk_market_id,
    neg_risk_request_id, question, rewards, token_outcome, token_price, token_token_id, token_winner,
    try_cast(regexp_extract(
        lower(COLUMNS('^(accepting_orders|active|archived|closed|enable_.*|is_50_50_outcome|neg_risk|notif.*)$')),
        '^(true|false|t|f|yes|no|y|n|1|0)$') AS BOOLEAN),
    try_cast(regexp_extract(
        COLUMNS('^(.*_base_fee|minimum_order_size|seconds_delay)$'), '^([+-]?[0-9]+)(\.0+)?$', 1) AS INTEGER),
    try_cast(round_even(try_cast(regexp_extract(
        COLUMNS('^(accepting_order_timestamp|end_date_iso)$'), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS BIGINT),
    CASE WHEN isfinite(try_cast(minimum_tick_size AS FLOAT)) THEN minimum_tick_size::FLOAT END AS minimum_tick_size,
    CASE
        WHEN starts_with(tags, '{') THEN regexp_extract_all(tags, '"([^"]*)"', 1)
        WHEN regexp_full_match(tags, $$\[\s*(('[^']*'|"[^"]*")\s*(,\s*('[^']*'|"[^"]*")\s*)*)?\]$$)
            THEN [item[2:-2] FOR item IN regexp_extract_all(tags, $$'[^']*'|"[^"]*"$$)]
    END AS tag_list,
    CASE WHEN len(tag_list) = 0 THEN '' ELSE array_to_string(tag_list, '|') END AS tag_text,
    CASE WHEN json_valid(tokens) AND regexp_matches(tokens, '^\s*\[') THEN
        from_json(tokens, '[{"token_id": "VARCHAR", "outcome": "VARCHAR", "price": "DOUBLE", "winner": "BOOLEAN"}]')
    END AS tokens
FROM cleaned
