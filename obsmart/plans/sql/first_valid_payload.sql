-- uses: payload_outcomes
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY endpoint_rank, attempt, payload_id) AS try_no
    FROM fetch_payloads JOIN payload_outcomes USING (payload_id, request_id)
), marked AS (
    SELECT *, min(try_no) FILTER (outcome = 'accepted') OVER (PARTITION BY request_id) AS won_at FROM tries
)
SELECT request_id,
       max(payload_id) FILTER (try_no = won_at) AS payload_id,
       max(endpoint_rank) FILTER (try_no = won_at) AS endpoint_rank,
       max(attempt) FILTER (try_no = won_at) AS attempt,
       coalesce(won_at - 1, count(*)) AS failed_attempts,
       arg_max(outcome, try_no) FILTER (won_at IS NULL OR try_no < won_at) AS last_error,
       coalesce(count(*) - won_at, 0) AS ignored
FROM marked
GROUP BY request_id, won_at
