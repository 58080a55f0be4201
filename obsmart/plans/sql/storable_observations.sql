-- The parsed observations that fit the warehouse, with the time their payload landed.
-- uses: parse_observations
SELECT *
FROM (
    SELECT o.* REPLACE (TRY_CAST(value::VARCHAR AS DECIMAL(18, 6)) AS value), received_at
    FROM parse_observations o JOIN fetch_payloads USING (payload_id)
)
WHERE value IS NOT NULL
