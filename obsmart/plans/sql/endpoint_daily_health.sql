-- uses: gated_payloads
SELECT make_timestamp(epoch_us(received_at))::DATE AS day,
       endpoint_rank,
       count(*) AS attempts,
       count(DISTINCT request_id) AS requests,
       count(*) FILTER (blocked_by = 'no_response') AS no_response,
       count(*) FILTER (blocked_by = 'http_error') AS http_errors,
       count(*) FILTER (blocked_by = 'html') AS html_pages,
       count(blocked_by) / count(*) AS blocked_share,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM gated_payloads
GROUP BY 1, 2
