-- uses: storable_observations, first_valid_payload, apply_series_metadata, usable_rows, coerce_backfill_rows
WITH writes AS (
    SELECT series_id, date_id, value, release_date, received_at, 'payload' AS origin, payload_id AS delivery_id,
           line_no::BIGINT AS position, [1, payload_id, line_no] AS turn
    FROM storable_observations SEMI JOIN first_valid_payload USING (payload_id)
    QUALIFY bool_and(series_id IN (SELECT series_id FROM apply_series_metadata)) OVER (PARTITION BY payload_id)
    UNION ALL
    SELECT series_id, date_id, value, release_date, received_at, 'staged', batch_id, row_id, [2, row_id]
    FROM usable_rows
    QUALIFY bool_and(series_id IN (SELECT series_id FROM apply_series_metadata)) OVER (PARTITION BY batch_id)
    UNION ALL
    SELECT series_id, date_id, value, release_date, received_at, 'backfill', upload_id, row_id, [3, row_id]
    FROM coerce_backfill_rows
    JOIN (SELECT row_id, upload_id, received_at FROM backfill_rows) USING (row_id)
    SEMI JOIN apply_series_metadata USING (series_id)
    WHERE drop_reason IS NULL
), winners AS (
    SELECT DISTINCT ON (series_id, date_id) * EXCLUDE (turn) FROM writes ORDER BY received_at DESC, turn DESC
)
SELECT *, 'stored' AS origin, NULL::BIGINT AS delivery_id, NULL::BIGINT AS position
FROM fact_observation ANTI JOIN winners USING (series_id, date_id)
UNION ALL
SELECT * FROM winners
