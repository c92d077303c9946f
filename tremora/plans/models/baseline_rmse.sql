WITH cells AS (
    SELECT floor(latitude) AS cell_lat, floor(longitude) AS cell_lon, avg(magnitude) AS cell_mean
    FROM finite_quakes GROUP BY ALL
),
scored AS (
    SELECT magnitude, cell_mean, (SELECT avg(magnitude) FROM finite_quakes) AS global_mean
    FROM scorable_reports
    LEFT JOIN cells ON cell_lat = floor(latitude) AND cell_lon = floor(longitude)
)
SELECT 'global_mean' AS model, count(*) AS test_rows, 0::BIGINT AS fallback_rows,
       sqrt(avg(pow(global_mean - magnitude, 2))) AS rmse, avg(abs(global_mean - magnitude)) AS mae
FROM scored
UNION ALL
SELECT 'cell_mean', count(*), count(*) - count(cell_mean),
       sqrt(avg(pow(coalesce(cell_mean, global_mean) - magnitude, 2))),
       avg(abs(coalesce(cell_mean, global_mean) - magnitude))
FROM scored
