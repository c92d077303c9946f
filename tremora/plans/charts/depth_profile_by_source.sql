WITH ranged AS (
    SELECT source_name AS source, depth, magnitude,
           min(depth) OVER own AS low, max(depth) OVER own AS high
    FROM finite_quakes WINDOW own AS (PARTITION BY source_name)
),
bins AS (
    SELECT source,
           if(low = high, 9,
              len([i FOR i IN range(1, 20) IF low + i * ((high - low) / 20) < depth]))
               ::INT AS depth_bin,
           avg(depth) AS mean_depth, avg(magnitude) AS mean_magnitude, count(*) AS quake_count
    FROM ranged GROUP BY 1, 2
)
SELECT *, min(mean_magnitude) OVER own AS color_low, max(mean_magnitude) OVER own AS color_high
FROM bins WINDOW own AS (PARTITION BY source)
