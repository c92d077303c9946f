WITH triggered AS (
    SELECT a.record_no
    FROM timed_quakes a JOIN timed_quakes b ON b.t BETWEEN a.t - 604800 AND a.t
    WHERE b.magnitude - a.magnitude > 0
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 50
)
SELECT record_no, year, magnitude, record_no IN (FROM triggered) AS is_aftershock FROM timed_quakes
