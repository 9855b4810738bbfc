WITH tokenised AS (
    SELECT line_id, regexp_extract_all(line, '[^ \t]+') AS tokens FROM sparse_lines
), typed AS (
    SELECT line_id, try_cast(tokens[1] AS INTEGER) AS label,
           [try_cast(split_part(pair, ':', 1) AS INTEGER) FOR pair IN tokens[2:]] AS indices,
           [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN tokens[2:]] AS numbers
    FROM tokenised
    WHERE regexp_full_match(array_to_string(tokens, ' '),
                            '[+-]?\d+( [+-]?\d+:[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)*')
)
SELECT * FROM typed
WHERE label IS NOT NULL
  AND list_unique([i FOR i IN indices IF i > 0]) = len(indices)
  AND len([x FOR x IN numbers IF isfinite(x)]) = len(numbers)
