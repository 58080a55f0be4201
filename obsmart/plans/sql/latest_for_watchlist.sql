-- uses: latest_value_per_series
SELECT DISTINCT team, series_id, latest_date IS NOT NULL AS found, latest_date, latest_value
FROM watchlist LEFT JOIN latest_value_per_series USING (series_id)
WHERE series_id IS NOT NULL
