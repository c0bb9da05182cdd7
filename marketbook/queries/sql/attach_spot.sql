SELECT
    question_id, market_id, time_frame, target, spot, abs(target - spot) / spot * 100 AS move
FROM (SELECT *, (SELECT price FROM spot_mid) AS spot FROM asset_questions)
WHERE is_latest AND asset = 'Bitcoin' AND target > 0 AND spot > 0
