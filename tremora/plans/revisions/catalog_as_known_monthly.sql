WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(fetched_at)), max(fetched_at), INTERVAL 1 MONTH))::DATE AS month
    FROM reports
),
known AS (
    SELECT month, withdrawn, magnitude
    FROM months JOIN reports ON fetched_at < month + INTERVAL 1 MONTH
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month, event_id ORDER BY updated DESC NULLS LAST, report_no DESC) = 1
)
SELECT month,
       count(*) FILTER (NOT withdrawn) AS live_events,
       count(*) FILTER (withdrawn) AS withdrawn_events,
       avg(magnitude) FILTER (NOT withdrawn) AS avg_magnitude,
       max(magnitude) FILTER (NOT withdrawn) AS max_magnitude
FROM months LEFT JOIN known USING (month) GROUP BY month
