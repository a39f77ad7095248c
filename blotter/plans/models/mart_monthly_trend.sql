SELECT crime_year, month(date)::INT AS crime_month, count(*) AS total_crimes,
    count(*) FILTER (is_arrest) AS total_arrests
FROM {incidents} WHERE date IS NOT NULL GROUP BY ALL
