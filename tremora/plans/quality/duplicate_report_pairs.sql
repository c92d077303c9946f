SELECT a.record_no AS record_no_a, b.record_no AS record_no_b, abs(a.t - b.t)::INT AS seconds_apart,
       2 * 6378.137 * asin(least(1, sqrt(
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
FROM timed_quakes a JOIN timed_quakes b ON b.t BETWEEN a.t - 16 AND a.t + 16
WHERE b.record_no - a.record_no > 0
  AND a.source <> '' AND b.source <> '' AND lower(a.source) <> lower(b.source)
  AND distance_km <= 100
