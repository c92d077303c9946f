WITH months AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
           date_trunc('month', day)::DATE AS month, count(*) AS n, max(magnitude) AS max_magnitude
    FROM located_quakes GROUP BY ALL
)
SELECT m.cell_lat, m.cell_lon, m.month, m.n AS quake_count,
       coalesce(sum(p.n), 0)::BIGINT AS prior_count, m.max_magnitude
FROM months m LEFT JOIN months p
  ON p.cell_lat = m.cell_lat AND p.cell_lon = m.cell_lon
 AND p.month < m.month AND p.month >= m.month - INTERVAL 12 MONTH
GROUP BY m.cell_lat, m.cell_lon, m.month, m.n, m.max_magnitude
HAVING m.n >= 5 AND 4 * m.n > prior_count
