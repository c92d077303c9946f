WITH RECURSIVE neighbors AS MATERIALIZED (
    SELECT a.record_no AS here, b.record_no AS there
    FROM timed_quakes a JOIN timed_quakes b ON b.t BETWEEN a.t - 43200 AND a.t + 43200
    WHERE 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 20
),
core AS MATERIALIZED (
    SELECT here FROM neighbors GROUP BY here HAVING count(*) >= 5
),
links AS MATERIALIZED (
    SELECT * FROM neighbors WHERE here IN (FROM core) AND there IN (FROM core)
),
reached(member, start) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT there, start FROM reached JOIN links ON here = member
),
clusters AS (
    SELECT member, min(start) AS cluster_id FROM reached GROUP BY member
)
SELECT here AS record_no,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(member) > 0 THEN 'border' ELSE 'noise' END
           AS role,
       min(cluster_id) AS cluster_id
FROM neighbors LEFT JOIN clusters ON member = there GROUP BY here
