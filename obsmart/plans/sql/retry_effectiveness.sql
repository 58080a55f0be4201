-- uses: payload_outcomes, first_valid_payload
SELECT p.endpoint_rank,
       p.attempt,
       count(*) AS attempts,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(w.payload_id) AS requests_won
FROM fetch_payloads p
JOIN payload_outcomes o ON o.payload_id = p.payload_id
LEFT JOIN first_valid_payload w ON w.payload_id = p.payload_id
GROUP BY 1, 2
