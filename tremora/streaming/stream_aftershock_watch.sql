WITH placed AS (
    SELECT * FROM reports
    WHERE event_id IS NOT NULL AND origin_time IS NOT NULL AND magnitude IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
followers AS (
    SELECT a.report_no, b.event_id AS follower, b.magnitude AS follower_magnitude
    FROM placed a JOIN placed b
      ON b.origin_time > a.origin_time AND b.origin_time <= a.origin_time + INTERVAL 24 HOUR
    WHERE a.magnitude >= 6 AND a.event_id <> b.event_id
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 100
)
SELECT report_no, event_id, magnitude, count(DISTINCT follower) AS follower_events,
       max(follower_magnitude) AS max_follower_magnitude
FROM placed LEFT JOIN followers USING (report_no) WHERE magnitude >= 6 GROUP BY ALL
