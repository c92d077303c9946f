SELECT record_no,
       6378137 * radians(longitude) AS x,
       CASE WHEN latitude = 0 THEN 0
            WHEN abs(latitude) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2))
       END AS y,
       if(longitude = 0, 0 * y, y * pi() / 180) AS y_legacy,
       magnitude AS mag, year, 4 * magnitude AS mag_size
FROM finite_quakes
