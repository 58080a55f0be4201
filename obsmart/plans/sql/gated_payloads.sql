-- The fetch log with the reason, if any, why an attempt was blocked.
SELECT * EXCLUDE (opening),
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN opening LIKE '<!doctype%' OR opening LIKE '%<html%' OR opening LIKE '%<head%' THEN 'html'
       END AS blocked_by
FROM (SELECT *, left(regexp_replace(lower(body), '^[\t-\r\x85\pZ]+', ''), 2000) AS opening FROM fetch_payloads)
