WITH lines AS (
    SELECT source_name AS source, count(*) AS train_rows,
           regr_intercept(magnitude, depth) AS intercept,
           if(abs(regr_slope(magnitude, depth)) < 1e-10, 0, regr_slope(magnitude, depth)) AS slope
    FROM finite_quakes GROUP BY 1 HAVING count(*) >= 10 AND min(depth) < max(depth)
)
SELECT source, train_rows, intercept, slope, count(report_no) AS test_rows,
       sqrt(avg(pow(intercept + slope * depth - magnitude, 2))) AS rmse
FROM lines LEFT JOIN scorable_reports ON upper(net) = source GROUP BY ALL
