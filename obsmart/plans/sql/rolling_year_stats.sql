SELECT series_id, date_id, count(value) OVER one_year AS observations,
       (sum(value) OVER one_year)::DOUBLE / observations AS mean_value,
       min(value) OVER one_year AS min_value, max(value) OVER one_year AS max_value
FROM fact_observation
WINDOW one_year AS (PARTITION BY series_id ORDER BY date_id RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)
