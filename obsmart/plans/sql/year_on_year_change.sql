-- uses: monthly_values
SELECT this_year.*,
       last_year.value AS year_ago_value,
       this_year.value - last_year.value AS change_abs,
       change_abs::DOUBLE / nullif(last_year.value, 0) AS change_pct
FROM monthly_values this_year
LEFT JOIN monthly_values last_year
    ON last_year.series_id = this_year.series_id AND last_year.month_start + INTERVAL 1 YEAR = this_year.month_start
