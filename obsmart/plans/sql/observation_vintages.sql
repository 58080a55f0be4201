-- uses: usable_rows
WITH writes AS (
    SELECT series_id, date_id, value, received_at, row_id FROM usable_rows
    UNION ALL
    SELECT series_id, date_id, value, NULL, NULL FROM fact_observation SEMI JOIN usable_rows USING (series_id, date_id)
), starts AS (
    SELECT *
    FROM writes
    WINDOW all_writes AS (PARTITION BY series_id, date_id ORDER BY received_at NULLS FIRST, row_id)
    QUALIFY row_number() OVER all_writes = 1 OR value IS DISTINCT FROM lag(value) OVER all_writes
)
SELECT series_id, date_id, (row_number() OVER in_order)::INT AS vintage, value,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY series_id, date_id ORDER BY received_at NULLS FIRST, row_id)
