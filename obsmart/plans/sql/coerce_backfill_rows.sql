WITH trimmed AS (
    SELECT row_id,
           regexp_replace(series_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code,
           regexp_replace(date_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS observed,
           regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS number,
           regexp_replace(release_date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS released,
           '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' AS day_shape,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_shape
    FROM backfill_rows
)
SELECT row_id,
       nullif(code, '') AS series_id,
       TRY_CAST(if(regexp_full_match(observed, day_shape) AND observed >= '0001', observed[:10], NULL) AS DATE)
           AS date_id,
       TRY_CAST(if(regexp_full_match(number, number_shape), number, NULL) AS DECIMAL(18, 6)) AS value,
       TRY_CAST(if(regexp_full_match(released, day_shape) AND released >= '0001', released[:10], NULL) AS DATE)
           AS release_date,
       CASE WHEN series_id IS NULL THEN 'no_code'
            WHEN date_id IS NULL THEN 'bad_date'
            WHEN value IS NULL THEN 'bad_value'
       END AS drop_reason
FROM trimmed
