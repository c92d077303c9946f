SELECT record_no, origin_time, row_number() OVER in_order AS sequence_no,
       pow(10, 1.5 * magnitude + 4.8) AS energy_joules,
       sum(energy_joules) OVER in_order AS cumulative_joules,
       coalesce(magnitude > max(magnitude) OVER (
           in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_record
FROM timed_quakes WINDOW in_order AS (ORDER BY t, record_no)
