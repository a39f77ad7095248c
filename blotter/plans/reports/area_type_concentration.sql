SELECT community_area, crime_type, count(*) AS total_crimes,
    count(*) / sum(count(*)) OVER (PARTITION BY community_area) AS area_share,
    sum(count(*)) OVER (PARTITION BY crime_type) / sum(count(*)) OVER () AS city_share,
    area_share / city_share AS concentration
FROM {incidents} WHERE community_area IS NOT NULL AND crime_type IS NOT NULL
GROUP BY community_area, crime_type
