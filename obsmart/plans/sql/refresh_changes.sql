-- uses: refresh_warehouse
SELECT series_id,
       date_id,
       if(earlier.date_id IS NULL, 'inserted', 'revised') AS change,
       earlier.value AS old_value,
       later.value AS new_value
FROM refresh_warehouse later LEFT JOIN fact_observation earlier USING (series_id, date_id)
WHERE earlier.date_id IS NULL OR earlier.value IS DISTINCT FROM later.value
