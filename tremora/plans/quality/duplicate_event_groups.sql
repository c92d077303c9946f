WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.record_no AS here, b.record_no AS there
    FROM timed_quakes a JOIN timed_quakes b ON lower(a.id) = lower(b.id)
    UNION
    SELECT a.record_no, b.record_no
    FROM timed_quakes a JOIN timed_quakes b ON b.t BETWEEN a.t - 16 AND a.t + 16
    WHERE a.source <> '' AND b.source <> '' AND lower(a.source) <> lower(b.source)
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 100
),
reached(record_no, start) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT there, start FROM reached JOIN links ON here = record_no
),
members AS (
    SELECT record_no, min(start) AS group_id FROM reached GROUP BY record_no
)
SELECT record_no, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (
           PARTITION BY group_id
           ORDER BY coalesce(lower(trim(status, ' ')) = 'reviewed', false) DESC, record_no DESC
       ) = 1 AS preferred
FROM members JOIN timed_quakes USING (record_no)
