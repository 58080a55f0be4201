-- uses: trimmed_staged
SELECT 'series_metadata' AS table_name, entry_id AS row_key, 'series_id' AS column_name
FROM series_metadata WHERE series_id IS NULL
UNION SELECT 'series_metadata', entry_id, 'series_name' FROM series_metadata WHERE series_name IS NULL
UNION SELECT 'series_metadata', entry_id, 'source' FROM series_metadata WHERE source IS NULL
UNION SELECT 'staged_observations', row_id, 'series_id' FROM trimmed_staged WHERE series_id IS NULL
UNION SELECT 'staged_observations', row_id, 'date_id' FROM trimmed_staged WHERE date_id IS NULL
UNION SELECT 'staged_observations', row_id, 'value' FROM trimmed_staged WHERE value IS NULL OR isnan(value)
