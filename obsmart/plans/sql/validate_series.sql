SELECT series_id,
       count(date_id) AS row_count,
       max(date_id) AS latest_date,
       CASE WHEN row_count = 0 THEN 'no_data'
            WHEN latest_date < DATE '2024-09-30' THEN 'too_old'
            ELSE 'ok'
       END AS status
FROM (SELECT DISTINCT series_id FROM watchlist WHERE series_id IS NOT NULL)
LEFT JOIN fact_observation USING (series_id)
GROUP BY series_id
