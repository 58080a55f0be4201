-- uses: monthly_values
SELECT series_id, year(month_start)::INT AS year, series_name, unit,
       max(value) FILTER (month(month_start) = 1) AS m01,
       max(value) FILTER (month(month_start) = 2) AS m02,
       max(value) FILTER (month(month_start) = 3) AS m03,
       max(value) FILTER (month(month_start) = 4) AS m04,
       max(value) FILTER (month(month_start) = 5) AS m05,
       max(value) FILTER (month(month_start) = 6) AS m06,
       max(value) FILTER (month(month_start) = 7) AS m07,
       max(value) FILTER (month(month_start) = 8) AS m08,
       max(value) FILTER (month(month_start) = 9) AS m09,
       max(value) FILTER (month(month_start) = 10) AS m10,
       max(value) FILTER (month(month_start) = 11) AS m11,
       max(value) FILTER (month(month_start) = 12) AS m12
FROM monthly_values JOIN dim_series USING (series_id)
GROUP BY ALL
