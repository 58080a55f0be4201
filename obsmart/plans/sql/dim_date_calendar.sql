SELECT date_id, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter, month(date_id)::INT AS month
FROM (
    SELECT date_id FROM dim_date
    UNION SELECT date_id FROM fact_observation
    UNION SELECT date_id FROM staged_observations
)
WHERE date_id IS NOT NULL
