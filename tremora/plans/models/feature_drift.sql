WITH sides AS (
    SELECT true AS old, latitude, longitude, depth, magnitude FROM finite_quakes
    UNION ALL
    SELECT false, latitude, longitude, depth, magnitude FROM scorable_reports
),
shares AS (
    SELECT *,
           sum(old::INT) OVER up_to / nullif(sum(old::INT) OVER whole, 0)
               - sum(1 - old::INT) OVER up_to / nullif(sum(1 - old::INT) OVER whole, 0) AS gap
    FROM sides UNPIVOT (value FOR feature IN (latitude, longitude, depth, magnitude))
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
),
features(feature) AS (VALUES ('latitude'), ('longitude'), ('depth'), ('magnitude'))
SELECT feature, count(*) FILTER (old) AS history_rows, count(*) FILTER (NOT old) AS recent_rows,
       avg(value) FILTER (old) AS history_mean, avg(value) FILTER (NOT old) AS recent_mean,
       max(abs(gap)) AS max_cdf_gap
FROM features LEFT JOIN shares USING (feature) GROUP BY feature
