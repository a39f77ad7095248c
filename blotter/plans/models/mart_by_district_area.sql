SELECT police_district, community_area, count(*) AS total_crimes,
    count(*) FILTER (is_arrest) AS total_arrests,
    count(*) FILTER (is_domestic) AS total_domestic_cases
FROM {incidents} GROUP BY ALL
