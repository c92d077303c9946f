WITH alerts AS (
    SELECT event_id, fetched_at AS alerted_at, magnitude AS alert_magnitude
    FROM reports WHERE magnitude >= 6
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, report_no) = 1
)
SELECT event_id, alerted_at, alert_magnitude, magnitude AS current_magnitude,
       CASE WHEN withdrawn THEN 'withdrawn' WHEN magnitude < 6 THEN 'downgraded' ELSE 'active' END
           AS state
FROM alerts JOIN current_reports USING (event_id)
