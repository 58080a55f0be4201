-- uses: load_observations, apply_series_metadata
WITH replayed AS (
    SELECT *
    FROM usable_rows SEMI JOIN fk_orphans USING (batch_id)
    QUALIFY bool_and(series_id IN (SELECT series_id FROM apply_series_metadata)) OVER (PARTITION BY batch_id)
), candidates AS (
    SELECT DISTINCT ON (series_id, date_id) series_id, date_id, value, release_date, received_at
    FROM replayed
    ORDER BY received_at DESC, row_id DESC
), winners AS (
    SELECT candidates.*
    FROM candidates LEFT JOIN load_observations USING (series_id, date_id)
    WHERE fetched_at IS NULL OR fetched_at < received_at
)
SELECT * FROM load_observations ANTI JOIN winners USING (series_id, date_id)
UNION ALL
SELECT * FROM winners
