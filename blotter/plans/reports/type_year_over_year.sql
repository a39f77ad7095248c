SELECT *, total_crimes - prev_year_crimes AS yoy_change,
    sign(yoy_change) * ((20000 * abs(yoy_change) + prev_year_crimes) // (2 * prev_year_crimes)) / 100
        AS yoy_change_pct
FROM (
    SELECT crime_type, crime_year, count(*) AS total_crimes, lag(crime_year) OVER w AS prev_year,
        lag(count(*)) OVER w AS prev_year_crimes
    FROM {incidents} WHERE crime_year IS NOT NULL GROUP BY crime_type, crime_year
    WINDOW w AS (PARTITION BY crime_type ORDER BY crime_year)
)
