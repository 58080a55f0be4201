-- uses: monthly_values
WITH changes AS (
    SELECT later.series_id, later.month_start, later.value - earlier.value AS change
    FROM monthly_values later
    JOIN monthly_values earlier
      ON earlier.series_id = later.series_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
), fits AS (
    SELECT own.series_id, date_diff('month', base.month_start, own.month_start)::INT AS lag_months, count(*) AS pairs,
           regr_slope(own.change, base.change) AS slope, corr(own.change, base.change) AS correlation,
           count(DISTINCT own.change) = 1 AS is_flat
    FROM changes own
    JOIN dim_series USING (series_id)
    JOIN changes base ON date_diff('month', base.month_start, own.month_start) BETWEEN 0 AND 12
    WHERE base.series_id = 'RTM0BASE' AND own.series_id <> 'RTM0BASE' AND unit = 'percent'
    GROUP BY ALL
    HAVING pairs >= 3 AND count(DISTINCT base.change) > 1
)
SELECT series_id, lag_months, pairs,
       CASE WHEN is_flat OR abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope,
       CASE WHEN is_flat THEN NULL WHEN abs(correlation) < 1e-9 THEN 0 ELSE correlation END AS correlation
FROM fits
