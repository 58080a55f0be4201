-- uses: payload_lines, payload_headers
SELECT p.payload_id,
       coalesce(found_by, 'empty') AS found_by,
       header_line_no,
       header,
       count(*) FILTER (line_no > header_line_no) AS data_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS table_text
FROM fetch_payloads p
LEFT JOIN payload_headers h ON h.payload_id = p.payload_id
LEFT JOIN payload_lines l ON l.payload_id = p.payload_id AND line_no >= header_line_no
GROUP BY ALL
