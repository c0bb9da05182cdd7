-- The landed lines, with `document` set where the line is one complete JSON object.
SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS document
FROM landed_json
