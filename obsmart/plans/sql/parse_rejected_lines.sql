-- uses: payload_fields, payload_outcomes, typed_records, parse_observations
SELECT payload_id,
       line_no,
       CASE WHEN r.line_no IS NULL THEN 'too_many_fields'
            WHEN series_text IS NULL THEN 'no_code'
            WHEN date_id IS NULL THEN 'bad_date'
            WHEN value_text IS NULL OR value_text IN ('..', 'n/a', 'NA') THEN 'missing_value'
            ELSE 'bad_value'
       END AS reason,
       line
FROM payload_fields
JOIN payload_outcomes USING (payload_id)
ANTI JOIN parse_observations USING (payload_id, line_no)
LEFT JOIN typed_records r USING (payload_id, line_no)
WHERE outcome = 'accepted' AND NOT is_header
