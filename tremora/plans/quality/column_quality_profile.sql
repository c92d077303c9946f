WITH cells AS (
    SELECT 'quake_history' AS table_name, column_name, text
    FROM (SELECT * EXCLUDE (record_no) FROM quake_history)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'quake_feed', column_name, text
    FROM (SELECT * EXCLUDE (report_no, fetched_at) FROM quake_feed)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
),
numbers AS (
    SELECT *,
           try_cast(regexp_extract(text, '(?i)^ *([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)[df]? *$', 1)
                    AS DOUBLE) AS value
    FROM cells
),
text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('quake_history', 'quake_feed') AND data_type = 'VARCHAR'
)
SELECT table_name, column_name, count(numbers.column_name) AS row_count,
       count(numbers.column_name) FILTER (coalesce(text, '') = '') AS missing_count,
       count(DISTINCT nullif(text, '')) AS distinct_count,
       max(length(text))::INT AS max_length,
       count(*) FILTER (isfinite(value)) AS finite_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM text_columns LEFT JOIN numbers USING (table_name, column_name)
GROUP BY table_name, column_name
