SELECT floor(10 * latitude)::INT AS grid_row, floor(10 * longitude)::INT AS grid_col,
       count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM located_quakes GROUP BY 1, 2
QUALIFY 1000 * approx_count >= total_count
