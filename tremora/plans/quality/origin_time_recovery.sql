WITH readings AS (
    SELECT record_no,
           trim(date, ' ') AS text,
           regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND text NOT LIKE '%0000' AS slashed,
           if(slashed, try_strptime(text, '%d/%m/%Y')::DATE, NULL) AS day_first,
           if(slashed, try_strptime(text, '%m/%d/%Y')::DATE, NULL) AS month_first,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}Z')
                 AND text NOT LIKE '0000%'
                THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS iso,
           try_cast(regexp_extract(trim(time, ' '), '^([01]\d|2[0-3])(:[0-5]\d){2}$')
                    AS TIME) AS clock
    FROM quake_history
)
SELECT record_no,
       CASE WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN iso IS NOT NULL THEN 'iso'
            ELSE 'none' END AS date_form,
       coalesce(day_first, month_first, iso::DATE) AS origin_date,
       coalesce(iso, origin_date + clock) AS origin_time,
       coalesce(day_first <> month_first, false) AS ambiguous
FROM readings
