WITH RECURSIVE parents AS MATERIALIZED (
    SELECT a.record_no AS child,
           first(b.record_no ORDER BY b.magnitude DESC, b.t, b.record_no) AS parent
    FROM timed_quakes a JOIN timed_quakes b ON b.t BETWEEN a.t - 604800 AND a.t
    WHERE b.magnitude - a.magnitude > 0
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 50
    GROUP BY a.record_no
),
families(record_no, parent_record_no, root_record_no, generation) AS (
    SELECT record_no, NULL::BIGINT, record_no, 0
    FROM timed_quakes WHERE record_no NOT IN (SELECT child FROM parents)
    UNION ALL
    SELECT child, parent, root_record_no, generation + 1
    FROM families JOIN parents ON parent = record_no
)
SELECT *, count(*) OVER (PARTITION BY root_record_no) AS family_size FROM families
