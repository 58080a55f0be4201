-- uses: usable_rows, fk_orphans
WITH winners AS (
    SELECT DISTINCT ON (series_id, date_id) series_id, date_id, value, release_date, received_at
    FROM usable_rows ANTI JOIN fk_orphans USING (batch_id)
    ORDER BY received_at DESC, row_id DESC
)
SELECT * FROM fact_observation ANTI JOIN winners USING (series_id, date_id)
UNION ALL
SELECT * FROM winners
