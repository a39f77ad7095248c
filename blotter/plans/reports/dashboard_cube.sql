SELECT grouping(crime_year, crime_type, police_district)::INT AS summed_over,
    crime_year, crime_type, police_district, count(*) AS total_crimes,
    count(*) FILTER (is_arrest) AS total_arrests, count(DISTINCT case_number) AS distinct_cases,
    (20000 * total_arrests + total_crimes) // (2 * total_crimes) / 100 AS arrests_rate_pct
FROM {incidents} GROUP BY CUBE (crime_year, crime_type, police_district) HAVING count(*) > 0
