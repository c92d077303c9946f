WITH described AS (
    SELECT magnitude, regexp_extract(
        lower(trim(split_part(coalesce(place, ''), ';', 1), ' ')),
        '(?s)^(?:([0-9]{1,5}) km [nesw]{1,3} of )?(?:(.*),)?([^,]*)$',
        ['km', 'locality', 'region']) AS parts
    FROM current_reports JOIN (SELECT DISTINCT report_no, place FROM quake_feed) USING (report_no)
    WHERE NOT withdrawn
),
events AS (
    SELECT magnitude, try_cast(parts.km AS INT) AS km,
           coalesce(nullif(trim(parts.region, ' '), ''), 'unknown') AS region,
           unnest([coalesce(nullif(trim(parts.locality, ' '), ''), 'unknown'), 'ALL']) AS locality
    FROM described
)
SELECT region, locality, count(*) AS event_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude, min(km) AS nearest_km
FROM events GROUP BY region, locality
