SELECT series_id,
       grain,
       date_trunc(nullif(grain, 'all'), date_id)::DATE AS period_start,
       count(*) AS observations,
       sum(value)::DOUBLE / count(*) AS mean_value,
       min(value) AS min_value,
       max(value) AS max_value,
       arg_max(value, date_id) AS last_value
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM fact_observation)
WHERE value IS NOT NULL
GROUP BY ALL
