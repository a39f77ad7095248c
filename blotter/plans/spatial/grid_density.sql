WITH located AS {located_incidents}, cells AS (
    SELECT cell_row, cell_col, count(*) AS total_crimes, count(*) FILTER (is_arrest) AS total_arrests
    FROM located GROUP BY ALL
)
SELECT *,
    (
        SELECT sum(total_crimes)::BIGINT FROM cells AS near
        WHERE abs(near.cell_row - c.cell_row) <= 1 AND abs(near.cell_col - c.cell_col) <= 1
    ) AS surrounding_crimes,
    (
        SELECT crime_type FROM located AS i
        WHERE (i.cell_row, i.cell_col) = (c.cell_row, c.cell_col) AND crime_type IS NOT NULL
        GROUP BY crime_type ORDER BY count(*) DESC, crime_type LIMIT 1
    ) AS top_type
FROM cells AS c
