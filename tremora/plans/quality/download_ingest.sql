WITH lines AS (
    SELECT file_id, line_no,
           if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text,
           CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(',' || text, ',("([^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM download_lines
),
headers AS (
    SELECT file_id, [lower(f) FOR f IN fields] AS names FROM lines WHERE line_no = 1
),
picked AS (
    SELECT file_id, line_no,
           nullif(fields[list_position(names, 'time')], '') AS date,
           fields[list_position(names, 'latitude')] AS latitude,
           fields[list_position(names, 'longitude')] AS longitude,
           fields[list_position(names, 'depth')] AS depth,
           fields[list_position(names, 'mag')] AS magnitude,
           nullif(fields[list_position(names, 'place')], '') AS place
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1
),
typed AS (
    SELECT file_id, line_no, date,
           try_cast(regexp_replace(
               regexp_extract(
                   COLUMNS('^(latitude|longitude|depth|magnitude)$'),
                   '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)) *$', 1),
               '([\d.])[dDfF]$', '\1') AS DOUBLE) AS "\1",
           place
    FROM picked
)
SELECT * FROM typed
WHERE date IS NOT NULL
  AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(depth) OR isnan(magnitude))
