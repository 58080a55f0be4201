-- Every record with its payload's date format, and its date and number where they can be read.
-- uses: payload_records
WITH shaped AS (
    SELECT *,
           regexp_replace(date_text, '[\t-\r\x85\pZ]+', ' ', 'g') AS day_text,
           CASE WHEN regexp_full_match(day_text, '\d\d? [A-Za-z]{3} \d{4}') THEN 'd MMM yyyy'
                WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}') THEN 'd/M/yyyy'
                WHEN regexp_full_match(day_text, '\d\d?-\d\d?-\d{4}') THEN 'd-M-yyyy'
                WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN 'yyyy-MM-dd'
                WHEN regexp_full_match(day_text, '\d\d? [A-Za-z]+ \d{4}') THEN 'd MMMM yyyy'
           END AS shape,
           try_strptime(day_text, ['%d %b %Y', '%d/%m/%Y', '%d-%m-%Y', '%Y-%m-%d', '%d %B %Y'])::DATE AS own_date,
           if(year(own_date) >= 1, shape, NULL) AS own_format,
           regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           TRY_CAST(if(is_number, value_text, NULL) AS DOUBLE) AS number
    FROM payload_records
), formats AS (
    SELECT payload_id,
           if(bool_or(own_format = 'd MMM yyyy'), 'd MMM yyyy', arg_min(own_format, line_no)) AS date_format
    FROM shaped
    WHERE own_format IS NOT NULL
    GROUP BY payload_id
)
SELECT payload_id, line_no, series_text, value_text, date_format,
       if(own_format = date_format, own_date, NULL) AS date_id,
       if(isfinite(number), number, NULL) AS value
FROM shaped LEFT JOIN formats USING (payload_id)
