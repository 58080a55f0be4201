WITH known AS (
    SELECT * FROM fact_observation WHERE value IS NOT NULL AND date_id <= DATE '2024-12-31'
), grid AS (
    SELECT series_id,
           last_day(unnest(range(date_trunc('month', min(date_id)), DATE '2025-01-01', INTERVAL 1 MONTH))) AS month_end
    FROM known
    GROUP BY series_id
)
SELECT g.series_id, month_end, date_id AS observed_on, value, month_end - date_id > 120 AS is_stale
FROM grid g ASOF JOIN known k ON k.series_id = g.series_id AND month_end >= date_id
