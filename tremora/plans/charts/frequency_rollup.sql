SELECT grain,
       CASE grain WHEN 'month' THEN printf('%04d-%02d', year, month(day))
                  WHEN 'year' THEN printf('%04d', year)
                  WHEN 'decade' THEN printf('%04d', year // 10 * 10)
                  ELSE 'all' END AS period,
       if(by_type, lower(trim(type, ' ')), 'ALL') AS event_type,
       count(*) AS quake_count, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
FROM finite_quakes,
     unnest(['month', 'year', 'decade', 'all']) AS grains(grain),
     unnest([true, false]) AS splits(by_type)
GROUP BY ALL
