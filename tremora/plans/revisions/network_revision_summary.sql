WITH events AS (
    SELECT first(net ORDER BY updated, report_no) AS net,
           first(epoch_ms(updated) - epoch_ms(origin_time) ORDER BY updated, report_no) AS delay_ms,
           last(magnitude ORDER BY updated, report_no)
               - first(magnitude ORDER BY updated, report_no) AS change
    FROM reports
    WHERE COLUMNS(['event_id', 'origin_time', 'updated', 'magnitude']) IS NOT NULL
    GROUP BY event_id
)
SELECT net, count(*) AS event_count, count(*) FILTER (change <> 0) AS revised_events,
       avg(abs(change)) AS mean_abs_change, median(delay_ms) / 1000 AS median_delay_seconds
FROM events GROUP BY net
