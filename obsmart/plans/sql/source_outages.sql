-- uses: gated_payloads
WITH runs AS (
    SELECT *,
           count(*) FILTER (blocked_by IS NULL) OVER in_order AS run,
           lead(received_at) OVER in_order AS next_at
    FROM gated_payloads
    WINDOW in_order AS (PARTITION BY endpoint_rank ORDER BY received_at, payload_id)
)
SELECT endpoint_rank,
       first(payload_id ORDER BY received_at, payload_id) AS first_payload_id,
       min(received_at) AS started_at,
       max(received_at) AS ended_at,
       count(*) AS attempts,
       count(DISTINCT request_id) AS requests,
       last(next_at ORDER BY received_at, payload_id) AS recovered_at
FROM runs
WHERE blocked_by IS NOT NULL
GROUP BY endpoint_rank, run
HAVING count(*) >= 3
