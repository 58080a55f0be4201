SELECT 'duplicate_key' AS rule, count(*) AS checked, count(*) - count(DISTINCT (series_id, date_id)) AS violations
FROM fact_observation
UNION ALL
SELECT 'unknown_series', count(*), count(*) FILTER (series_id NOT IN (SELECT series_id FROM dim_series))
FROM fact_observation
UNION ALL
SELECT 'unknown_date', count(*), count(*) FILTER (date_id NOT IN (SELECT date_id FROM dim_date))
FROM fact_observation
UNION ALL
SELECT 'null_value', count(*), count(*) FILTER (value IS NULL) FROM fact_observation
UNION ALL
SELECT 'null_fetched_at', count(*), count(*) FILTER (fetched_at IS NULL) FROM fact_observation
UNION ALL
SELECT 'released_early', count(*), count(*) FILTER (release_date < date_id) FROM fact_observation
UNION ALL
SELECT 'no_observations', count(*), count(*) FILTER (series_id NOT IN (SELECT series_id FROM fact_observation))
FROM dim_series
UNION ALL
SELECT 'placeholder_name', count(*), count(*) FILTER (series_name = '(pending)') FROM dim_series
UNION ALL
SELECT 'unused_date', count(*), count(*) FILTER (date_id NOT IN (SELECT date_id FROM fact_observation))
FROM dim_date
