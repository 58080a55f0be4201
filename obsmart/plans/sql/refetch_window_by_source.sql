-- uses: usable_rows
WITH stored AS (
    SELECT *, (year(max(date_id) OVER (PARTITION BY series_id)) - year(date_id))::INT AS reach FROM fact_observation
), keys AS (
    SELECT series_id, reach, bool_or(stored.value IS DISTINCT FROM usable_rows.value) AS differs
    FROM stored JOIN usable_rows USING (series_id, date_id)
    GROUP BY series_id, date_id, reach
)
SELECT source,
       count(reach) AS compared,
       count(*) FILTER (differs) AS revised,
       (list(reach ORDER BY reach) FILTER (differs))[(50 * revised + 99) // 100] AS p50_years,
       (list(reach ORDER BY reach) FILTER (differs))[(95 * revised + 99) // 100] AS p95_years,
       max(reach) FILTER (differs) AS window_years
FROM dim_series LEFT JOIN keys USING (series_id)
GROUP BY source
