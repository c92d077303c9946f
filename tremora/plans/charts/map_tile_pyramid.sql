WITH tiled AS (
    SELECT zoom::INT AS zoom,
           least(floor(n * (longitude + 180) / 360), n - 1)::INT AS tile_x,
           least(floor(n * (1 - ln(tan(pi() / 4 + radians(latitude) / 2)) / pi()) / 2), n - 1)::INT
               AS tile_y,
           record_no, magnitude
    FROM located_quakes, (SELECT zoom, pow(2, zoom) AS n FROM range(11) AS zooms(zoom))
    WHERE abs(latitude) <= 85.05
)
SELECT zoom, tile_x, tile_y, count(*) AS quake_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude
FROM tiled GROUP BY ALL
