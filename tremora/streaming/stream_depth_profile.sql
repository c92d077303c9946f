SELECT CASE WHEN depth < low THEN -1
            WHEN depth > high THEN 20
            WHEN low = high THEN 9
            ELSE len([i FOR i IN range(1, 20) IF low + i * ((high - low) / 20) < depth])
       END::INT AS depth_bin,
       avg(depth) AS mean_depth, avg(magnitude) AS mean_magnitude, count(*) AS report_count
FROM (SELECT DISTINCT * FROM scorable_reports),
     (SELECT min(depth) AS low, max(depth) AS high FROM finite_quakes HAVING count(*) > 0)
GROUP BY 1
