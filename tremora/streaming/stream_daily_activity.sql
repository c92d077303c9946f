SELECT origin_time::DATE AS event_date, net, count(*) AS report_count,
       count(DISTINCT event_id) AS event_count, max(magnitude) AS max_magnitude
FROM reports WHERE fetched_at <= origin_time + INTERVAL 7 DAY GROUP BY ALL
