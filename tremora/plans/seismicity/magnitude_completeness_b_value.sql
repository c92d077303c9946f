WITH events AS (
    SELECT source_name AS source, year // 10 * 10 AS decade, floor(10 * magnitude + 0.5) / 10 AS m
    FROM finite_quakes
),
peaks AS (
    SELECT source, decade, m AS completeness FROM events GROUP BY source, decade, m
    QUALIFY row_number() OVER (PARTITION BY source, decade ORDER BY count(*) DESC, m) = 1
)
SELECT source, decade, count(*) AS quake_count, completeness,
       count(*) FILTER (m >= completeness) AS complete_count,
       log10(exp(1)) / (avg(m) FILTER (m >= completeness) - completeness + 0.05) AS b_value
FROM events JOIN peaks USING (source, decade) GROUP BY source, decade, completeness
