-- uses: change_vs_prev_period
SELECT source,
       (row_number() OVER (PARTITION BY source ORDER BY round(abs(change_pct), 9) DESC, series_id))::INT AS place,
       series_id, series_name, latest_date, latest_value, prev_value, change_pct
FROM change_vs_prev_period JOIN dim_series USING (series_id)
WHERE change_pct IS NOT NULL AND latest_date >= DATE '2024-09-30'
QUALIFY place <= 10
