-- uses: payload_fields, payload_outcomes
WITH headers AS (
    SELECT payload_id, len(fields) AS width, [upper(f) FOR f IN fields] AS titles
    FROM payload_fields JOIN payload_outcomes USING (payload_id)
    WHERE is_header AND outcome = 'accepted'
), layouts AS (
    SELECT payload_id, width,
           if(list_has_all(titles, ['DATE', 'SERIES', 'VALUE']), titles, ['DATE', 'SERIES', 'VALUE']) AS titles
    FROM headers
)
SELECT payload_id,
       line_no,
       fields[list_position(titles, 'DATE')] AS date_text,
       fields[list_position(titles, 'SERIES')] AS series_text,
       fields[list_position(titles, 'VALUE')] AS value_text
FROM payload_fields JOIN layouts USING (payload_id)
WHERE NOT is_header AND len(fields) <= width
