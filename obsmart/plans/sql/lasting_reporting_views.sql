-- uses: publish_reporting_views, refresh_warehouse
WITH newest AS (
    SELECT series_id, date_id, value, fetched_at,
           lag(date_id) OVER by_date AS prev_date,
           lag(value) OVER by_date AS prev_value,
           max(fetched_at) OVER (PARTITION BY series_id) AS last_fetched_at
    FROM refresh_warehouse
    WINDOW by_date AS (PARTITION BY series_id ORDER BY date_id)
    QUALIFY lead(date_id) OVER by_date IS NULL
)
SELECT 'before' AS stage, * FROM publish_reporting_views
UNION ALL
SELECT 'after', series_id, series_name, source, unit, frequency, date_id, value, fetched_at, prev_date, prev_value,
       value - prev_value, (value - prev_value)::DOUBLE / nullif(prev_value, 0), last_fetched_at
FROM apply_series_metadata JOIN newest USING (series_id)
