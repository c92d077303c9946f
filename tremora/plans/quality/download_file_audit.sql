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
    SELECT file_id, max(text) FILTER (line_no = 1) AS header,
           coalesce(max([lower(f) FOR f IN fields]) FILTER (line_no = 1 AND text <> ''),
                    []) AS names
    FROM lines GROUP BY file_id
),
kinds AS (
    SELECT file_id, names,
           CASE WHEN line_no <= 1 THEN 'header'
                WHEN coalesce(text, '') = '' THEN 'blank'
                WHEN text = header THEN 'repeated'
                WHEN fields IS NULL THEN 'bad'
                WHEN len(fields) < len(names) THEN 'short'
                WHEN len(fields) > len(names) THEN 'long'
                ELSE 'good' END AS kind
    FROM lines JOIN headers USING (file_id)
)
SELECT file_id, len(names)::INT AS header_fields,
       coalesce(array_to_string([
           name FOR name IN ['time', 'latitude', 'longitude', 'depth', 'mag']
           IF NOT list_contains(names, name)], ','), '') AS missing_columns,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'repeated') AS repeated_headers,
       count(*) FILTER (kind = 'bad') AS bad_quote_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'good') AS good_lines
FROM kinds GROUP BY file_id, names
