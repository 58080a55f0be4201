WITH codes AS (
    SELECT DISTINCT regexp_replace(code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS series_id
    FROM (SELECT unnest(string_split(series_id, ',')) AS code FROM watchlist)
), wanted AS (
    SELECT series_id,
           series_id NOT IN (SELECT series_id FROM dim_series) AS is_unknown,
           greatest(make_date(year(max(date_id)) - 2, 1, 1), DATE '1990-01-01') AS first_day
    FROM codes LEFT JOIN (FROM fact_observation WHERE date_id <= DATE '2025-01-28') USING (series_id)
    WHERE series_id <> ''
    GROUP BY series_id
), numbered AS (
    SELECT *,
           rank() OVER (ORDER BY is_unknown)
               + (row_number() OVER (PARTITION BY is_unknown ORDER BY first_day, series_id) - 1) // 50 AS request_id
    FROM wanted
)
SELECT request_id,
       string_agg(series_id, ',' ORDER BY series_id) AS series_codes,
       strftime(min(first_day), '%d/%b/%Y') AS date_from,
       'now' AS date_to
FROM numbered
GROUP BY request_id
