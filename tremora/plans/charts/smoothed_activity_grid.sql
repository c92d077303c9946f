WITH nodes AS (
    SELECT cell_lat::INT AS cell_lat, cell_lon::INT AS cell_lon,
           cell_lat + 0.5::DOUBLE AS latitude, cell_lon + 0.5::DOUBLE AS longitude
    FROM range(-90, 90) AS a(cell_lat), range(-180, 180) AS b(cell_lon)
),
distances AS (
    SELECT cell_lat, cell_lon, magnitude,
           2 * 6378.137 * asin(least(1, sqrt(
               pow(sin(radians(q.latitude - n.latitude) / 2), 2)
               + cos(radians(q.latitude)) * cos(radians(n.latitude))
               * pow(sin(radians(q.longitude - n.longitude) / 2), 2)))) AS km
    FROM located_quakes q JOIN nodes n ON n.latitude BETWEEN q.latitude - 1.4 AND q.latitude + 1.4
)
SELECT cell_lat, cell_lon, count(*) AS quake_count, sum(exp(-km * km / 5000)) AS activity,
       sum(exp(-km * km / 5000) * magnitude) / activity AS weighted_magnitude
FROM distances WHERE km <= 150 GROUP BY cell_lat, cell_lon
