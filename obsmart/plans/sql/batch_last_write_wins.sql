-- uses: usable_rows
SELECT series_id, date_id, row_id, batch_id, received_at, value, release_date,
       count(*) OVER (PARTITION BY series_id, date_id) AS writes
FROM usable_rows
QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY received_at DESC, row_id DESC) = 1
