WITH ranged AS (
    SELECT depth, magnitude, min(depth) OVER () AS low, max(depth) OVER () AS high
    FROM finite_quakes
),
bins AS (
    SELECT if(low = high, 9,
              len([i FOR i IN range(1, 20) IF low + i * ((high - low) / 20) < depth]))
               ::INT AS depth_bin,
           avg(depth) AS mean_depth, avg(magnitude) AS mean_magnitude, count(*) AS quake_count
    FROM ranged GROUP BY 1
)
SELECT *, min(mean_magnitude) OVER () AS color_low, max(mean_magnitude) OVER () AS color_high
FROM bins
