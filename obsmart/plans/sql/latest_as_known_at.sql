-- uses: usable_rows
WITH writes AS (
    SELECT *, unnest([DATE '2025-02-01', DATE '2025-03-01', DATE '2025-04-01']) AS cutoff
    FROM (SELECT * FROM usable_rows UNION ALL BY NAME SELECT * FROM fact_observation)
), states AS (
    SELECT DISTINCT ON (cutoff, series_id, date_id) *
    FROM writes
    WHERE received_at IS NULL OR epoch_us(received_at) < epoch_us(cutoff::TIMESTAMP)
    ORDER BY received_at DESC NULLS LAST, row_id DESC
)
SELECT cutoff, series_id, count(*) AS observations, max(date_id) AS latest_date,
       arg_max_null(value, date_id) AS latest_value
FROM states
GROUP BY ALL
