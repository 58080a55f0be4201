-- uses: usable_rows, fk_orphans
WITH all_rows AS (
    SELECT batch_id, count(DISTINCT row_id) AS received FROM staged_observations GROUP BY ALL
), good_rows AS (
    SELECT batch_id, count(*) AS usable, count(DISTINCT (series_id, date_id)) AS written FROM usable_rows GROUP BY ALL
), first_writes AS (
    SELECT DISTINCT ON (series_id, date_id) batch_id
    FROM usable_rows ANTI JOIN fk_orphans USING (batch_id) ANTI JOIN fact_observation USING (series_id, date_id)
    ORDER BY received_at, row_id
), inserts AS (
    SELECT batch_id, count(*) AS new_keys FROM first_writes GROUP BY ALL
)
SELECT batch_id,
       CASE WHEN usable IS NULL THEN 'empty' WHEN r.batch_id IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       received,
       coalesce(usable, 0) AS given,
       coalesce(new_keys, 0) AS inserted,
       if(status = 'loaded', written - inserted, 0) AS updated
FROM all_rows
LEFT JOIN good_rows USING (batch_id)
LEFT JOIN inserts USING (batch_id)
LEFT JOIN (SELECT DISTINCT batch_id FROM fk_orphans) r USING (batch_id)
