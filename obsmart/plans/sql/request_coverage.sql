-- uses: asked_codes, fetch_observations
SELECT request_id,
       series_id,
       CASE WHEN count(date_id) = 0 THEN 'missing'
            WHEN count(a.series_id) = 0 THEN 'unasked'
            ELSE 'delivered'
       END AS status,
       count(date_id) AS observations,
       min(date_id) AS first_date,
       max(date_id) AS last_date
FROM asked_codes a FULL JOIN fetch_observations USING (request_id, series_id)
WHERE request_id IN (SELECT request_id FROM fetch_requests)
GROUP BY 1, 2
