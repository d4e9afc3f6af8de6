-- `body` where it is a valid JSON object, as an expression.
CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END
