WITH ranked AS (
    SELECT series_id, date_id, value, (row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC))::INT AS rn
    FROM fact_observation
)
SELECT newer.*,
       older.date_id AS prev_date,
       older.value AS prev_value,
       newer.value - older.value AS change_abs,
       change_abs::DOUBLE / nullif(older.value, 0) AS change_pct
FROM ranked newer LEFT JOIN ranked older ON older.series_id = newer.series_id AND older.rn = newer.rn + 1
