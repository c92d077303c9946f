SELECT event_id, report_no, origin_time, latitude, longitude, depth, magnitude
FROM current_reports WHERE NOT withdrawn
