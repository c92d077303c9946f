WITH events AS MATERIALIZED (
    FROM timed_quakes QUALIFY record_no = max(record_no) OVER (PARTITION BY lower(id))
),
triggered AS (
    SELECT a.record_no
    FROM events a JOIN events b ON b.t BETWEEN a.t - 604800 AND a.t
    WHERE b.magnitude - a.magnitude > 0
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 50
)
SELECT year, count(*) AS event_count,
       count(*) FILTER (independent) AS independent_count,
       avg(magnitude) FILTER (independent) AS avg_magnitude,
       max(magnitude) FILTER (independent) AS max_magnitude
FROM (SELECT *, record_no NOT IN (FROM triggered) AS independent FROM events)
GROUP BY year
