SELECT series_id, max(fetched_at) AS last_fetched_at, max(date_id) AS latest_observation_date
FROM fact_observation
GROUP BY ALL
