-- uses: usable_rows
SELECT batch_id, series_id, date_id, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM usable_rows
GROUP BY ALL
HAVING count(*) > 1
