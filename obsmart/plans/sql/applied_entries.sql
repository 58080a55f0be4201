-- The catalogue after the entries, with the entry that gave each row.
WITH sound AS (
    SELECT *
    FROM series_metadata
    QUALIFY bool_and(series_id || series_name || source IS NOT NULL) OVER (PARTITION BY script_id)
), candidates AS (
    SELECT * FROM sound UNION ALL BY NAME SELECT * FROM dim_series
)
SELECT series_id, series_name, source, unit, frequency, notes, entry_id
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY series_id
    ORDER BY if(on_conflict = 'update', entry_id, NULL) DESC NULLS LAST, entry_id NULLS FIRST
) = 1
