SELECT event_id, record_no, year, latitude, longitude, depth, magnitude, entries, variants
FROM latest_entries JOIN (
    SELECT lower(id) AS event_id, count(*) AS entries,
           count(DISTINCT (date, latitude, longitude, depth, magnitude)) AS variants
    FROM finite_quakes GROUP BY 1
) USING (event_id)
