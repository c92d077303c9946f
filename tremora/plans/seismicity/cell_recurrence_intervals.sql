WITH occurrences AS (
    SELECT DISTINCT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
                    origin_time, t
    FROM timed_quakes WHERE magnitude >= 5
),
gaps AS (
    SELECT *, (t - lag(t) OVER (PARTITION BY cell_lat, cell_lon ORDER BY t)) / 86400 AS days
    FROM occurrences
)
SELECT cell_lat, cell_lon, count(*) AS gap_count, avg(days) AS mean_gap_days,
       median(days) AS median_gap_days, max(days) AS max_gap_days, max(origin_time) AS last_origin
FROM gaps WHERE days IS NOT NULL GROUP BY ALL
