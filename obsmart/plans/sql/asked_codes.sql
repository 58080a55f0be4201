-- The distinct codes of every request.
SELECT DISTINCT request_id, regexp_replace(code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS series_id
FROM (SELECT request_id, unnest(string_split(series_codes, ',')) AS code FROM fetch_requests)
WHERE series_id <> ''
