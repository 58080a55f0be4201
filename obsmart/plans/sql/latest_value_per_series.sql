SELECT series_id, series_name, source, unit, frequency, date_id AS latest_date, value AS latest_value, fetched_at
FROM dim_series JOIN fact_observation USING (series_id)
QUALIFY date_id = max(date_id) OVER (PARTITION BY series_id)
