-- uses: usable_rows
SELECT batch_id, series_id, count(*) AS orphan_rows, min(date_id) AS first_date, max(date_id) AS last_date
FROM usable_rows ANTI JOIN dim_series USING (series_id)
GROUP BY ALL
