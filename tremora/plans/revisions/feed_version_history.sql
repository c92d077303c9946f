WITH published AS (
    SELECT * FROM reports
    WHERE event_id IS NOT NULL AND updated IS NOT NULL
    QUALIFY report_no = max(report_no) OVER (PARTITION BY event_id, updated)
)
SELECT event_id, (row_number() OVER in_order)::INT AS version, report_no, updated AS valid_from,
       lead(updated) OVER in_order AS valid_to, magnitude, withdrawn
FROM published WINDOW in_order AS (PARTITION BY event_id ORDER BY updated)
