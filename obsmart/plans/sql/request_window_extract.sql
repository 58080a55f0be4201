-- uses: asked_codes
WITH ranges AS (
    SELECT request_id,
           coalesce(trim(date_from, ' '), '01/Jan/1990') AS first_day,
           coalesce(nullif(trim(date_to, ' '), 'now'), '31/Dec/9999') AS last_day
    FROM fetch_requests
)
SELECT request_id, series_id, date_id, value
FROM ranges JOIN asked_codes USING (request_id) JOIN fact_observation USING (series_id)
WHERE regexp_full_match(first_day, '\d\d/[A-Za-z]{3}/\d{4}')
  AND regexp_full_match(last_day, '\d\d/[A-Za-z]{3}/\d{4}')
  AND date_id BETWEEN try_strptime(first_day, '%d/%b/%Y') AND try_strptime(last_day, '%d/%b/%Y')
