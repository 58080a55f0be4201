WITH rates AS (
    SELECT series_id, date_id, value, lag(value) OVER (PARTITION BY series_id ORDER BY date_id) AS value_before
    FROM fact_observation JOIN dim_series USING (series_id)
    WHERE unit = 'percent' AND value IS NOT NULL
), spells AS (
    SELECT *, count(*) FILTER (value <> value_before) OVER (PARTITION BY series_id ORDER BY date_id) AS spell
    FROM rates
)
SELECT series_id,
       min(date_id) AS first_date,
       max(date_id) AS last_date,
       count(*) AS observations,
       min(value) AS value,
       first(spells.value - value_before ORDER BY date_id) AS step
FROM spells
GROUP BY series_id, spell
