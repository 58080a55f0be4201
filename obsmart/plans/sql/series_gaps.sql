-- Walks through every day between two observations and counts those on which a whole period begins.
WITH pairs AS (
    SELECT series_id, lower(trim(frequency, ' ')) AS frequency, date_id AS gap_before,
           lag(date_id) OVER (PARTITION BY series_id ORDER BY date_id) AS gap_after
    FROM fact_observation JOIN dim_series USING (series_id)
    WHERE value IS NOT NULL
), between_days AS (
    SELECT *, gap_after + unnest(range(1, gap_before - gap_after))::INT AS d FROM pairs
)
SELECT series_id, gap_after, gap_before, count(*)::INT AS missing_periods
FROM between_days
WHERE CASE frequency
          WHEN 'daily' THEN isodow(d) <= 5
          WHEN 'weekly' THEN isodow(d) = 1 AND d + 7 <= gap_before
          WHEN 'monthly' THEN d = date_trunc('month', d) AND d + INTERVAL 1 MONTH <= gap_before
          WHEN 'quarterly' THEN d = date_trunc('quarter', d) AND d + INTERVAL 3 MONTH <= gap_before
          WHEN 'annual' THEN d = date_trunc('year', d) AND d + INTERVAL 1 YEAR <= gap_before
      END
GROUP BY ALL
