SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
       count(*) AS quake_count, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude,
       min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) < 10 OR min(year) = max(year) THEN NULL
            WHEN abs(10 * regr_slope(magnitude, year)) < 1e-8 THEN 0
            ELSE 10 * regr_slope(magnitude, year) END AS slope_per_decade
FROM located_quakes GROUP BY 1, 2
