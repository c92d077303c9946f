WITH RECURSIVE cells AS (
    SELECT floor(10 * latitude)::INT AS grid_row,
           floor(10 * if(longitude = 180, -180, longitude))::INT AS grid_col,
           count(*) AS quake_count
    FROM located_quakes GROUP BY ALL
),
dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY grid_row, grid_col) AS cell
    FROM cells WHERE quake_count >= 2 * (SELECT avg(quake_count) FROM cells)
),
links AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there
    FROM dense a JOIN dense b ON b.grid_row BETWEEN a.grid_row - 1 AND a.grid_row + 1
    WHERE abs(a.grid_col - b.grid_col) IN (0, 1, 3599)
),
reached(cell, start) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT there, start FROM reached JOIN links ON here = cell
)
SELECT grid_row, grid_col, quake_count,
       arg_min(grid_row, cell) OVER region AS region_row,
       arg_min(grid_col, cell) OVER region AS region_col,
       count(*) OVER region AS region_cells,
       (sum(quake_count) OVER region)::BIGINT AS region_quakes
FROM dense JOIN (SELECT cell, min(start) AS first_cell FROM reached GROUP BY cell) USING (cell)
WINDOW region AS (PARTITION BY first_cell)
