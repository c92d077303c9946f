WITH events AS (
    SELECT year, year // 10 * 10 AS decade, floor(10 * magnitude + 0.5) / 10 AS m FROM finite_quakes
),
decades AS (
    SELECT year // 10 * 10 AS decade, count(*) AS years
    FROM (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM events)
    GROUP BY decade
)
SELECT decade, steps.m AS magnitude, count(*) FILTER (events.m = steps.m) AS quake_count,
       count(*) FILTER (events.m >= steps.m) AS at_least_count,
       at_least_count / years AS at_least_per_year
FROM (SELECT DISTINCT decade, m FROM events) steps
JOIN events USING (decade)
JOIN decades USING (decade)
GROUP BY decade, steps.m, years
