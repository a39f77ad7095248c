WITH years AS (
    SELECT crime_year, count(*) AS total_crimes, count(*) FILTER (is_arrest) AS total_arrests
    FROM {incidents} WHERE crime_year IS NOT NULL GROUP BY ALL
)
SELECT y.*, earlier.total_crimes AS prev_year_crimes,
    y.total_crimes - prev_year_crimes AS yoy_change,
    sign(yoy_change) * ((20000 * abs(yoy_change) + prev_year_crimes) // (2 * prev_year_crimes)) / 100
        AS yoy_change_pct
FROM years AS y ASOF LEFT JOIN years AS earlier ON y.crime_year > earlier.crime_year
