-- uses: data_freshness
SELECT source,
       lower(trim(frequency, ' ')) AS frequency,
       count(*) AS series,
       count(*) FILTER (latest_observation_date >= DATE '2024-09-30') AS ok,
       count(*) FILTER (latest_observation_date < DATE '2024-09-30') AS too_old,
       count(*) FILTER (latest_observation_date IS NULL) AS no_data,
       min(latest_observation_date) AS oldest_latest_date,
       max(last_fetched_at) AS last_fetched_at
FROM dim_series LEFT JOIN data_freshness USING (series_id)
GROUP BY 1, 2
