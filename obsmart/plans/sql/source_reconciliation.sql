-- uses: storable_observations
WITH delivered AS (
    SELECT DISTINCT ON (series_id, date_id) series_id, date_id, value
    FROM storable_observations
    ORDER BY received_at DESC, payload_id DESC, line_no DESC
), spans AS (
    SELECT series_id, min(date_id) AS first_date, max(date_id) AS last_date FROM delivered GROUP BY ALL
)
SELECT series_id, first_date, last_date,
       count(*) FILTER (d.value = f.value) AS matching,
       count(*) FILTER (d.date_id = f.date_id AND d.value IS DISTINCT FROM f.value) AS differing,
       count(*) FILTER (f.date_id IS NULL) AS not_stored,
       count(*) FILTER (d.date_id IS NULL AND f.date_id BETWEEN first_date AND last_date) AS not_delivered,
       max(abs(d.value - f.value)) AS max_abs_diff
FROM delivered d FULL JOIN fact_observation f USING (series_id, date_id) JOIN spans USING (series_id)
GROUP BY 1, 2, 3
