-- The header and the data lines of every payload, split into unquoted and trimmed fields.
-- uses: payload_lines, payload_headers
WITH split AS (
    SELECT payload_id, line_no, line, line_no = header_line_no AS is_header,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM payload_lines JOIN payload_headers USING (payload_id)
    WHERE line_no >= header_line_no
), unquoted AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS plain FROM split
)
SELECT payload_id, line_no, line, is_header,
       [nullif(regexp_replace(f, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') FOR f IN plain] AS fields
FROM unquoted
