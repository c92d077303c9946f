WITH ranged AS (
    SELECT record_no, measure, value, min(value) OVER own AS low, max(value) OVER own AS high
    FROM (SELECT record_no, depth, magnitude FROM finite_quakes)
        UNPIVOT (value FOR measure IN (depth, magnitude))
    WINDOW own AS (PARTITION BY measure)
),
binned AS (
    SELECT record_no, measure,
           if(low = high, 9,
              len([i FOR i IN range(1, 20) IF low + i * ((high - low) / 20) < value]))
               AS bin
    FROM ranged
),
events AS (
    SELECT record_no, sum(if(measure = 'depth', 20 * bin, bin)) AS square FROM binned GROUP BY 1
),
squares AS (
    SELECT (square // 20)::INT AS depth_bin, (square % 20)::INT AS magnitude_bin,
           count(record_no) AS quake_count
    FROM range(400) AS grid(square) LEFT JOIN events USING (square)
    WHERE EXISTS (FROM events)
    GROUP BY 1, 2
)
SELECT *, quake_count / nullif(sum(quake_count) OVER (PARTITION BY depth_bin), 0) AS share_of_depth
FROM squares
