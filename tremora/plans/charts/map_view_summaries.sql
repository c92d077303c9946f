WITH markers AS (
    SELECT 6378137 * radians(longitude) AS x,
           CASE WHEN latitude = 0 THEN 0
                WHEN abs(latitude) < 90
                THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y,
           magnitude, year
    FROM located_quakes
)
SELECT view_id, count(year) AS quake_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude, min(year) AS first_year, max(year) AS last_year
FROM map_views LEFT JOIN markers
  ON x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max AND NOT (isnan(x_max) OR isnan(y_max))
GROUP BY view_id
