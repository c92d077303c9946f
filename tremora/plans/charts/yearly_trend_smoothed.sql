WITH years AS (
    SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM finite_quakes
)
SELECT y.year,
       count(*) FILTER (q.year = y.year) AS quake_count,
       if(y.year > min(q.year), quake_count - count(*) FILTER (q.year = y.year - 1), NULL)
           AS count_change,
       avg(magnitude) FILTER (q.year = y.year) AS avg_magnitude,
       avg(magnitude) FILTER (q.year >= y.year - 4) AS avg_magnitude_5y,
       max(magnitude) AS max_so_far
FROM years y JOIN finite_quakes q ON q.year <= y.year
GROUP BY y.year
