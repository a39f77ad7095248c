WITH incidents AS {incidents}, rated AS (
    SELECT community_area, crime_year, area_name, count(id) AS total_crimes,
        CASE WHEN residents > 0
            THEN (200000 * count(id) + residents::HUGEINT) // (2 * residents::HUGEINT) / 100
        END AS crimes_per_1000
    FROM community_areas
    JOIN (SELECT DISTINCT crime_year FROM incidents) ON crime_year IS NOT NULL
    LEFT JOIN incidents USING (community_area, crime_year)
    GROUP BY community_area, crime_year, area_name, residents
)
SELECT *, CASE WHEN crimes_per_1000 IS NOT NULL
    THEN rank() OVER (PARTITION BY crime_year ORDER BY crimes_per_1000 DESC NULLS LAST)
END::INT AS rate_rank
FROM rated
