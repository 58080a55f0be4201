-- uses: observation_vintages
WITH figures AS (
    SELECT *, arg_min(value, vintage) OVER (PARTITION BY series_id, date_id) AS first_figure
    FROM observation_vintages
    WHERE value IS NOT NULL
), ends AS (
    SELECT series_id, first_figure, arg_max(value, vintage) AS final_figure, bool_or(value <> first_figure) AS moved,
           max(abs((value - first_figure)::DOUBLE / nullif(first_figure, 0))) AS size
    FROM figures
    GROUP BY series_id, date_id, first_figure
)
SELECT source,
       lower(trim(frequency, ' ')) AS frequency,
       count(*) AS observations,
       count(*) FILTER (moved) AS revised,
       count(*) FILTER (final_figure > first_figure) AS revised_up,
       count(*) FILTER (final_figure < first_figure) AS revised_down,
       count(*) FILTER (moved AND final_figure = first_figure) AS reverted,
       quantile_disc(round_even(size * 10000, 0) / 10000, 0.5) FILTER (moved) AS median_revision_pct,
       max(size) AS max_revision_pct
FROM ends JOIN dim_series USING (series_id)
GROUP BY 1, 2
