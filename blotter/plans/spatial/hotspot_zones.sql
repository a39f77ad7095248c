WITH RECURSIVE dense AS (
    SELECT cell_row, cell_col, [cell_row, cell_col] AS cell, count(*) AS total_crimes
    FROM {located_incidents} GROUP BY cell_row, cell_col
    QUALIFY 2 * total_crimes * count(*) OVER () >= 3 * sum(total_crimes) OVER ()
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM dense AS a JOIN dense AS b
        ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
), reached (cell, origin) AS (
    SELECT cell, cell FROM dense
    UNION SELECT other, origin FROM reached JOIN links USING (cell) WHERE origin < other
)
SELECT cell_row, cell_col, total_crimes, first_cell[1] AS zone_row, first_cell[2] AS zone_col,
    count(*) OVER w AS zone_cells, (sum(total_crimes) OVER w)::BIGINT AS zone_crimes
FROM dense JOIN (SELECT cell, min(origin) AS first_cell FROM reached GROUP BY cell) USING (cell)
WINDOW w AS (PARTITION BY first_cell)
