-- uses: first_valid_payload, storable_observations, apply_series_metadata
WITH landed AS (
    SELECT request_id, count(*) AS payloads FROM fetch_payloads GROUP BY ALL
), yields AS (
    SELECT payload_id, count(*) AS observations,
           bool_and(series_id IN (SELECT series_id FROM apply_series_metadata)) AS all_known
    FROM storable_observations
    GROUP BY payload_id
)
SELECT request_id,
       coalesce(payloads, 0) AS attempts,
       payload_id,
       CASE WHEN payloads IS NULL THEN 'not_landed'
            WHEN payload_id IS NULL THEN 'fetch_failed'
            WHEN observations IS NULL THEN 'empty'
            WHEN all_known THEN 'loaded'
            ELSE 'rejected'
       END AS status,
       if(all_known, observations, 0) AS upserted
FROM fetch_requests
LEFT JOIN landed USING (request_id)
LEFT JOIN first_valid_payload USING (request_id)
LEFT JOIN yields USING (payload_id)
