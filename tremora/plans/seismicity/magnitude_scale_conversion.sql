WITH scaled AS MATERIALIZED (
    SELECT *, upper(trim(magnitude_type, ' ')) AS scale, scale LIKE 'MW%' AS is_moment
    FROM timed_quakes
),
lines AS (
    SELECT a.scale, count(*) AS pairs, avg(a.magnitude) AS own, avg(b.magnitude) AS moment,
           covar_pop(a.magnitude, b.magnitude) AS covariance,
           tan(atan2(2 * covariance, var_pop(a.magnitude) - var_pop(b.magnitude)) / 2) AS slope
    FROM scaled a JOIN scaled b ON b.t BETWEEN a.t - 16 AND a.t + 16
    WHERE NOT a.is_moment AND b.is_moment
      AND a.source <> '' AND b.source <> '' AND lower(a.source) <> lower(b.source)
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 100
    GROUP BY a.scale
)
SELECT record_no, scale, magnitude, coalesce(pairs, 0) AS pair_count,
       CASE WHEN is_moment THEN magnitude
            WHEN pairs >= 10 AND covariance > 1e-9 THEN moment + slope * (magnitude - own)
       END AS moment_magnitude
FROM scaled LEFT JOIN lines USING (scale)
