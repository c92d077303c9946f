WITH maxima AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
           max(magnitude) AS historical_max
    FROM located_quakes GROUP BY ALL
),
placed AS (
    SELECT report_no, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, magnitude
    FROM reports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND magnitude IS NOT NULL
)
SELECT report_no, cell_lat, cell_lon, magnitude, historical_max
FROM placed LEFT JOIN maxima USING (cell_lat, cell_lon)
WHERE historical_max IS NULL OR magnitude > historical_max
