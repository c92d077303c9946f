SELECT DISTINCT report_no, fetched_at::DATE AS fetched_date, date,
       latitude, longitude, depth, magnitude
FROM clean_reports
