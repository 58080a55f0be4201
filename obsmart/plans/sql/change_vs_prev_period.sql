-- uses: change_history
SELECT series_id, date_id AS latest_date, value AS latest_value, prev_date, prev_value, change_abs, change_pct
FROM change_history
WHERE rn = 1
