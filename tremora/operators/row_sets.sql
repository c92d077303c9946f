-- The row sets of history.py and feed.py, for the statements that check each report.
WITH history_typed AS (
    SELECT
        record_no, date, time, type, magnitude_type, id, source, status,
        if(source <> '', upper(source), 'UNKNOWN') AS source_name,
        CASE WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') AND date NOT LIKE '%0000'
             THEN try_strptime(date, '%d/%m/%Y')::DATE END AS day,
        try_cast(regexp_replace(
            regexp_extract(
                COLUMNS('^(latitude|longitude|depth|magnitude)$'),
                '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)) *$', 1),
            '([\d.])[dDfF]$', '\1') AS DOUBLE) AS "\1"
    FROM quake_history
),
dated_records AS (
    SELECT *, year(day)::INT AS year FROM history_typed WHERE day IS NOT NULL
),
complete_quakes AS (
    SELECT * FROM dated_records
    WHERE NOT (isnan(latitude) OR isnan(longitude) OR isnan(depth) OR isnan(magnitude))
      AND id <> '' AND type <> '' AND magnitude_type <> ''
),
finite_quakes AS (
    SELECT * FROM complete_quakes
    WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(depth) AND isfinite(magnitude)
),
located_quakes AS (
    SELECT * FROM finite_quakes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
timed_quakes AS (
    SELECT *, day + try_cast(time AS TIME) AS origin_time, epoch(origin_time)::BIGINT AS t
    FROM located_quakes
    WHERE regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
latest_entries AS (
    SELECT lower(id) AS event_id, * FROM finite_quakes
    QUALIFY record_no = max(record_no) OVER (PARTITION BY lower(id))
),
yearly_table AS (
    SELECT year, count(*) AS quake_count, avg(magnitude) AS avg_magnitude,
           max(magnitude) AS max_magnitude
    FROM dated_records GROUP BY year HAVING NOT isnan(avg(magnitude))
),
typed_reports AS (
    SELECT
        report_no, fetched_at, nullif(time, '') AS date, lower(nullif(id, '')) AS event_id,
        if(net <> '', lower(net), 'unknown') AS net,
        coalesce(lower(trim(status, ' ')) = 'deleted', false) AS withdrawn,
        try_strptime(
            regexp_extract(
                regexp_replace(COLUMNS('^(origin_time|updated)$'), '^0000', 'none'),
                '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z$'),
            '%Y-%m-%dT%H:%M:%S.%gZ') AS "\1",
        try_cast(regexp_replace(
            regexp_extract(
                COLUMNS('^(latitude|longitude|depth|magnitude)$'),
                '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)) *$', 1),
            '([\d.])[dDfF]$', '\1') AS DOUBLE) AS "\1"
    FROM (SELECT *, time AS origin_time, mag AS magnitude FROM quake_feed)
),
clean_reports AS (
    SELECT * FROM typed_reports
    WHERE date IS NOT NULL
      AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(depth) OR isnan(magnitude))
),
scorable_reports AS (
    SELECT * FROM clean_reports
    WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(depth) AND isfinite(magnitude)
),
-- Each report once, with null in place of a measure that is not finite.
reports AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(depth), depth, NULL) AS depth,
        if(isfinite(magnitude), magnitude, NULL) AS magnitude)
    FROM typed_reports
),
current_reports AS (
    SELECT *, origin_time IS NOT NULL
              AND latitude + longitude + depth + magnitude IS NOT NULL AS usable
    FROM reports
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY updated DESC NULLS LAST, report_no DESC) = 1
)
