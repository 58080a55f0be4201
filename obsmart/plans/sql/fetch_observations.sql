-- uses: first_valid_payload, parse_observations
SELECT request_id, o.* FROM parse_observations o JOIN first_valid_payload USING (payload_id)
