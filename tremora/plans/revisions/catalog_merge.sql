SELECT event_id, 'history' AS taken_from, day AS event_date, year,
       latitude, longitude, depth, magnitude
FROM latest_entries
WHERE event_id NOT IN (SELECT event_id FROM current_reports WHERE withdrawn OR usable)
UNION ALL
SELECT event_id, 'feed', origin_time::DATE, year(origin_time)::INT,
       latitude, longitude, depth, magnitude
FROM current_reports WHERE usable AND NOT withdrawn
