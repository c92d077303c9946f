SELECT source_name AS source, year // 10 * 10 AS decade, count(*) AS quake_count,
       count(*) FILTER (depth IN (10, 33)) / count(*) AS default_share,
       avg(depth) AS mean_depth,
       avg(depth) FILTER (depth NOT IN (10, 33)) AS mean_resolved_depth
FROM finite_quakes
GROUP BY source_name, decade
