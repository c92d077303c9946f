WITH merged AS (
    SELECT year, magnitude FROM latest_entries
    WHERE event_id NOT IN (SELECT event_id FROM current_reports WHERE withdrawn OR usable)
    UNION ALL
    SELECT year(origin_time)::INT, magnitude FROM current_reports WHERE usable AND NOT withdrawn
)
SELECT year, count(*) AS quake_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude
FROM merged GROUP BY year
