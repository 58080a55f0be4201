-- uses: typed_records
SELECT payload_id, line_no, series_text AS series_id, date_id, value, NULL::DATE AS release_date
FROM typed_records
WHERE series_text IS NOT NULL AND date_id IS NOT NULL AND value IS NOT NULL
