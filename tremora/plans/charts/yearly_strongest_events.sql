SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY magnitude DESC, record_no)::INT AS position,
       event_id, record_no, latitude, longitude, depth, magnitude
FROM latest_entries QUALIFY position <= 10
