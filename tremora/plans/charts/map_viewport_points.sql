WITH markers AS (
    SELECT record_no,
           6378137 * radians(longitude) AS x,
           CASE WHEN latitude = 0 THEN 0
                WHEN abs(latitude) < 90
                THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y,
           magnitude AS mag, year, 4 * magnitude AS mag_size
    FROM finite_quakes
)
SELECT * FROM markers WHERE x BETWEEN -2000000 AND 6000000 AND y BETWEEN -1000000 AND 7000000
