WITH gaps AS (
    SELECT net, fetched_at,
           epoch(fetched_at - lag(fetched_at) OVER (PARTITION BY net ORDER BY fetched_at)) AS gap
    FROM (SELECT DISTINCT net, fetched_at FROM typed_reports)
)
SELECT net, count(*) AS fetch_count, median(gap) / 3600 AS median_gap_hours,
       greatest(max(gap), min(silence)) / 3600 AS longest_gap_hours,
       CASE WHEN max(gap) > min(silence)
            THEN first(fetched_at ORDER BY gap DESC NULLS LAST, fetched_at DESC)
       END AS longest_gap_end,
       max(fetched_at) AS last_heard, min(silence) / 3600 AS silent_hours
FROM (SELECT *, epoch(max(fetched_at) OVER () - fetched_at) AS silence FROM gaps) GROUP BY net
