-- uses: gated_payloads, payload_fields
SELECT p.payload_id,
       request_id,
       coalesce(blocked_by, if(len(fields) < 3, 'bad_shape', 'accepted')) AS outcome,
       if(blocked_by = 'html', replace(left(body, 200), chr(10), ' '), NULL) AS preview
FROM gated_payloads p
LEFT JOIN payload_fields f ON f.payload_id = p.payload_id AND is_header
