-- The staged rows with their codes trimmed of Unicode white space.
SELECT * REPLACE (nullif(regexp_replace(series_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS series_id)
FROM staged_observations
