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
),
events AS MATERIALIZED (
    SELECT * FROM members JOIN timed_quakes USING (record_no)
    QUALIFY row_number() OVER (
        PARTITION BY group_id
        ORDER BY coalesce(lower(trim(status, ' ')) = 'reviewed', false) DESC, record_no DESC) = 1
),
parents AS MATERIALIZED (
    SELECT a.record_no AS child,
           first(b.record_no ORDER BY b.magnitude DESC, b.t, b.record_no) AS parent
    FROM events a JOIN events b ON b.t BETWEEN a.t - 604800 AND a.t
    WHERE b.magnitude - a.magnitude > 0
      AND 2 * 6378.137 * asin(least(1, sqrt(
              pow(sin(radians(a.latitude - b.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 50
    GROUP BY a.record_no
),
descendants(member, root, generation) AS (
    SELECT child, parent, 1 FROM parents WHERE parent NOT IN (SELECT child FROM parents)
    UNION ALL
    SELECT child, root, generation + 1 FROM descendants JOIN parents ON parent = member
)
SELECT main.record_no, main.origin_time, main.magnitude, count(*) AS aftershock_count,
       max(generation) AS generations, max(later.t - main.t) / 86400 AS duration_days,
       min(main.magnitude - later.magnitude) AS magnitude_gap
FROM descendants
JOIN events main ON main.record_no = root
JOIN events later ON later.record_no = member
GROUP BY ALL
