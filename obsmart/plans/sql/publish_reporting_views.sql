-- uses: latest_value_per_series, change_vs_prev_period, data_freshness
SELECT l.*, prev_date, prev_value, change_abs, change_pct, last_fetched_at
FROM latest_value_per_series l JOIN change_vs_prev_period USING (series_id) JOIN data_freshness USING (series_id)
