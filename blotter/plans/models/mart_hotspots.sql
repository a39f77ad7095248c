WITH pairs AS (
    SELECT community_area, crime_type, crime_year, count(*) AS total_crimes,
        count(*) FILTER (is_arrest) AS total_arrests,
        count(*) FILTER (is_domestic) AS domestic_crimes
    FROM {incidents} WHERE community_area IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (
        SELECT count(*) + 1 FROM pairs AS other
        WHERE other.crime_year IS NOT DISTINCT FROM p.crime_year
            AND other.total_crimes > p.total_crimes
    )::INT AS hotspot_rank
    FROM pairs AS p
)
SELECT * FROM ranked WHERE hotspot_rank <= 20
