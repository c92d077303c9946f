WITH placed AS (
    SELECT * FROM reports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND magnitude IS NOT NULL
),
distances AS (
    SELECT report_no, record_no, q.magnitude,
           round(1000 * 2 * 6378.137 * asin(least(1, sqrt(
               pow(sin(radians(r.latitude - q.latitude) / 2), 2)
               + cos(radians(r.latitude)) * cos(radians(q.latitude))
               * pow(sin(radians(r.longitude - q.longitude) / 2), 2)))))::BIGINT AS meters
    FROM placed r JOIN located_quakes q ON lower(q.id) IS DISTINCT FROM r.event_id
),
estimates AS (
    SELECT report_no,
           list_avg(arg_min(magnitude, (meters << 37) + record_no, 10)) AS estimated_magnitude,
           list_max(min(meters, 10)) AS radius_m
    FROM distances GROUP BY report_no
)
SELECT report_no, magnitude, estimated_magnitude, radius_m
FROM placed LEFT JOIN estimates USING (report_no)
