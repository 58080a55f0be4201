-- uses: batch_last_write_wins
SELECT series_id,
       date_id,
       CASE WHEN f.series_id IS NULL THEN 'insert'
            WHEN w.value IS DISTINCT FROM f.value THEN 'revise'
            WHEN w.release_date IS DISTINCT FROM f.release_date THEN 'redate'
            ELSE 'touch'
       END AS action,
       f.value AS old_value,
       w.value AS new_value,
       w.value - f.value AS revision
FROM batch_last_write_wins w LEFT JOIN fact_observation f USING (series_id, date_id)
