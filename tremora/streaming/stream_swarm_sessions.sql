WITH placed AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
           origin_time, event_id, magnitude
    FROM reports
    WHERE event_id IS NOT NULL AND origin_time IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
paused AS (
    SELECT *, origin_time > lag(origin_time) OVER in_order + INTERVAL 6 HOUR AS after_pause
    FROM placed WINDOW in_order AS (PARTITION BY cell_lat, cell_lon ORDER BY origin_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER so_far AS session
    FROM paused WINDOW so_far AS (PARTITION BY cell_lat, cell_lon ORDER BY origin_time)
)
SELECT cell_lat, cell_lon, min(origin_time) AS first_origin, max(origin_time) AS last_origin,
       count(DISTINCT event_id) AS event_count, max(magnitude) AS max_magnitude
FROM numbered GROUP BY cell_lat, cell_lon, session HAVING event_count >= 3
