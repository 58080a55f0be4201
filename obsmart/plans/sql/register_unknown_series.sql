-- uses: usable_rows
SELECT *, false AS is_new FROM dim_series
UNION
SELECT series_id, '(pending)', 'unknown', NULL, NULL, NULL, true
FROM usable_rows ANTI JOIN dim_series USING (series_id)
