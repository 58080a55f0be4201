WITH base AS (
    SELECT date_id AS base_date, value AS base_value
    FROM fact_observation
    WHERE series_id = 'RTM0BASE' AND value IS NOT NULL
)
SELECT series_id, date_id, value, base_date, base_value, value - base_value AS spread
FROM fact_observation JOIN dim_series USING (series_id) ASOF LEFT JOIN base ON date_id >= base_date
WHERE unit = 'percent' AND series_id <> 'RTM0BASE' AND value IS NOT NULL
