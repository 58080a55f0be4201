-- The cleaned, non-blank lines of every payload: line_no counts all lines, place only the non-blank ones.
WITH split AS (
    SELECT payload_id, string_split_regex(body, '\r\n|[\n\v\f\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS lines
    FROM fetch_payloads
), cleaned AS (
    SELECT payload_id,
           generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(trim(unnest(lines), chr(65279)), '[\t-\r\x85\pZ]+$', '') AS line
    FROM split
)
SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY line_no) AS place
FROM cleaned
WHERE line <> ''
