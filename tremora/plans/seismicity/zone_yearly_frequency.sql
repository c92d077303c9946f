WITH zones AS (
    SELECT zone_id, zone_name,
           [c.longitude FOR c IN outline] AS xs, [c.latitude FOR c IN outline] AS ys
    FROM seismic_zones
    WHERE len(outline) >= 3
      AND len([c FOR c IN outline IF isfinite(c.longitude) AND isfinite(c.latitude)]) = len(outline)
),
edges AS (
    SELECT zone_id, zone_name, unnest(xs) AS x1, unnest(ys) AS y1,
           unnest(xs[2:] || xs[:1]) AS x2, unnest(ys[2:] || ys[:1]) AS y2
    FROM zones
),
held AS (
    SELECT zone_id, zone_name, record_no, year, magnitude
    FROM located_quakes JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY zone_id, zone_name, record_no, year, magnitude
    HAVING count(*) FILTER (
               (y1 > latitude) <> (y2 > latitude)
               AND longitude < x1 + (x2 - x1) * (latitude - y1) / nullif(y2 - y1, 0)) % 2 = 1
        OR bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
                   AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT zone_id, year, zone_name, count(*) AS quake_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude
FROM held GROUP BY ALL
