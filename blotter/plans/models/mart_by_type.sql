SELECT crime_year, crime_type, count(*) AS total_crimes,
    count(*) FILTER (is_arrest) AS total_arrests,
    (20000 * total_arrests + total_crimes) // (2 * total_crimes) / 100 AS total_arrests_pct
FROM {incidents} GROUP BY crime_year, crime_type
