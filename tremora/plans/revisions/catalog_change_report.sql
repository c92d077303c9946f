SELECT event_id,
       CASE WHEN withdrawn THEN 'withdrawn'
            WHEN NOT usable THEN 'unusable'
            WHEN record_no IS NULL THEN 'new'
            WHEN h.day = origin_time::DATE AND h.latitude = f.latitude AND h.longitude = f.longitude
             AND h.depth = f.depth AND h.magnitude = f.magnitude THEN 'unchanged'
            ELSE 'revised' END AS change,
       record_no, report_no, h.magnitude AS old_magnitude, f.magnitude AS new_magnitude
FROM current_reports f LEFT JOIN latest_entries h USING (event_id)
