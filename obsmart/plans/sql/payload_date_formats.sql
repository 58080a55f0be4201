-- uses: typed_records
SELECT payload_id, date_format, count(*) AS records, count(date_id) AS dated,
       min(date_id) AS first_date, max(date_id) AS last_date
FROM typed_records
GROUP BY ALL
