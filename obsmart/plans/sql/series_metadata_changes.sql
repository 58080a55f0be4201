-- uses: applied_entries
SELECT *
FROM (
    SELECT n.series_id,
           unnest(['series_name', 'source', 'unit', 'frequency', 'notes']) AS attribute,
           if(o.series_id IS NULL, 'insert', 'update') AS action,
           unnest([o.series_name, o.source, o.unit, o.frequency, o.notes]) AS old_value,
           unnest([n.series_name, n.source, n.unit, n.frequency, n.notes]) AS new_value,
           entry_id
    FROM applied_entries n LEFT JOIN dim_series o ON o.series_id = n.series_id
)
WHERE old_value IS DISTINCT FROM new_value
