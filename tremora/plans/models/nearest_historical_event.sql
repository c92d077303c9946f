WITH placed AS (
    SELECT * FROM reports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
distances AS (
    SELECT report_no, record_no,
           round(1000 * 2 * 6378.137 * asin(least(1, sqrt(
               pow(sin(radians(r.latitude - q.latitude) / 2), 2)
               + cos(radians(r.latitude)) * cos(radians(q.latitude))
               * pow(sin(radians(r.longitude - q.longitude) / 2), 2)))))::BIGINT AS meters
    FROM placed r, located_quakes q
),
closest AS (
    SELECT report_no, arg_min(record_no, (meters::HUGEINT << 64) + record_no) AS record_no,
           min(meters) AS distance_m
    FROM distances GROUP BY report_no
)
SELECT report_no, record_no, distance_m, q.magnitude AS historical_magnitude
FROM placed LEFT JOIN closest USING (report_no) LEFT JOIN located_quakes q USING (record_no)
