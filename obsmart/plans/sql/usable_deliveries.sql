-- The staged rows that can be loaded, with rounded values. Redelivered rows are still repeated.
-- uses: trimmed_staged
SELECT *
FROM (SELECT * REPLACE (TRY_CAST(value::VARCHAR AS DECIMAL(18, 6)) AS value) FROM trimmed_staged)
WHERE series_id IS NOT NULL AND date_id IS NOT NULL AND value IS NOT NULL
