WITH counted AS (
    SELECT 'dim_series' AS table_name, 1 AS key_columns, 3 AS required_columns, count(*) AS row_count,
           ['series_id', 'series_name', 'source', 'unit', 'frequency', 'notes'] AS titles,
           [count(series_id), count(series_name), count(source), count(unit), count(frequency), count(notes)] AS filled
    FROM dim_series
    UNION ALL
    SELECT 'dim_date', 1, 1, count(*),
           ['date_id', 'year', 'quarter', 'month'],
           [count(date_id), count(year), count(quarter), count(month)]
    FROM dim_date
    UNION ALL
    SELECT 'fact_observation', 2, 2, count(*),
           ['series_id', 'date_id', 'value', 'release_date', 'fetched_at'],
           [count(series_id), count(date_id), count(value), count(release_date), count(fetched_at)]
    FROM fact_observation
)
SELECT table_name, titles[place] AS column_name, place::INT AS position, place <= key_columns AS is_key,
       place <= required_columns AS required, row_count, filled[place] AS non_null_count
FROM (SELECT *, generate_subscripts(titles, 1) AS place FROM counted)
