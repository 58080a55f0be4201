-- The runs of days that were asked for and never answered, found day by day.
-- uses: asked_codes, payload_outcomes
WITH ranges AS (
    SELECT request_id,
           coalesce(trim(date_from, ' '), '01/Jan/1990') AS first_day,
           coalesce(
               nullif(trim(date_to, ' '), 'now'), strftime(make_timestamp(epoch_us(requested_at)), '%d/%b/%Y')
           ) AS last_day,
           request_id IN (SELECT request_id FROM payload_outcomes WHERE outcome = 'accepted') AS is_answered
    FROM fetch_requests
), days AS (
    SELECT series_id, is_answered,
           unnest(
               generate_series(try_strptime(first_day, '%d/%b/%Y'), try_strptime(last_day, '%d/%b/%Y'), INTERVAL 1 DAY)
           )::DATE AS day
    FROM ranges JOIN asked_codes USING (request_id)
    WHERE regexp_full_match(first_day, '\d\d/[A-Za-z]{3}/\d{4}')
      AND regexp_full_match(last_day, '\d\d/[A-Za-z]{3}/\d{4}')
), unanswered AS (
    SELECT series_id, day, day - (row_number() OVER (PARTITION BY series_id ORDER BY day))::INT AS run
    FROM days
    GROUP BY series_id, day
    HAVING NOT bool_or(is_answered)
)
SELECT series_id, strftime(min(day), '%d/%b/%Y') AS date_from, strftime(max(day), '%d/%b/%Y') AS date_to
FROM unanswered
GROUP BY series_id, run
