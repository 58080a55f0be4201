SELECT source,
       lower(trim(frequency, ' ')) AS frequency,
       count(*) AS observations,
       count(release_date) AS released,
       min(release_date - date_id)::INT AS min_lag,
       median(release_date - date_id) AS median_lag,
       max(release_date - date_id)::INT AS max_lag
FROM fact_observation JOIN dim_series USING (series_id)
GROUP BY 1, 2
