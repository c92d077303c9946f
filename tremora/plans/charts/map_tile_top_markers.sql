WITH tiled AS (
    SELECT zoom::INT AS zoom,
           least(floor(n * (longitude + 180) / 360), n - 1)::INT AS tile_x,
           least(floor(n * (1 - ln(tan(pi() / 4 + radians(latitude) / 2)) / pi()) / 2), n - 1)::INT
               AS tile_y,
           record_no, magnitude
    FROM located_quakes, (SELECT zoom, pow(2, zoom) AS n FROM unnest([2, 5, 8]) AS zooms(zoom))
    WHERE abs(latitude) <= 85.05
)
SELECT zoom, tile_x, tile_y,
       row_number() OVER (PARTITION BY zoom, tile_x, tile_y ORDER BY magnitude DESC, record_no)::INT
           AS position,
       record_no, magnitude, 4 * magnitude AS mag_size
FROM tiled QUALIFY position <= 10
