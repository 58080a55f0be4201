-- The header line of every payload that has a line, and the rule that found it.
-- uses: payload_lines
WITH rated AS (
    SELECT *,
           replace(upper(line), ' ', '') AS letters,
           CASE WHEN line LIKE '%,%'
                     AND letters LIKE '%DATE%' AND letters LIKE '%SERIES%' AND letters LIKE '%VALUE%' THEN 1
                WHEN line LIKE '%,%,%' THEN 2
                ELSE 3
           END AS rule_no
    FROM payload_lines
    WHERE place <= 200
)
SELECT payload_id, ['names', 'commas', 'first_line'][rule_no] AS found_by, line_no AS header_line_no, line AS header
FROM rated
QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY rule_no, line_no) = 1
