-- uses: refresh_warehouse, apply_series_metadata
SELECT series_id,
       series_name,
       count(date_id) AS row_count,
       max(date_id) AS latest_date,
       arg_max_null(value, date_id) AS latest_value,
       max(fetched_at) AS last_fetched_at,
       CASE WHEN row_count = 0 THEN 'no_data'
            WHEN latest_date < DATE '2024-12-31' THEN 'too_old'
            ELSE 'ok'
       END AS status
FROM (SELECT DISTINCT series_id FROM watchlist WHERE series_id IS NOT NULL)
LEFT JOIN apply_series_metadata USING (series_id)
LEFT JOIN refresh_warehouse USING (series_id)
GROUP BY series_id, series_name
