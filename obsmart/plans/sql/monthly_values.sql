-- The last value of every series in each month that has one.
SELECT series_id, date_trunc('month', date_id)::DATE AS month_start, arg_max(value, date_id) AS value
FROM fact_observation
WHERE fact_observation.value IS NOT NULL
GROUP BY ALL
