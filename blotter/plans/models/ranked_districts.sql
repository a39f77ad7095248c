-- A district's rank is one more than the number of busier districts in its year.
WITH districts AS (
    SELECT police_district, crime_year, count(*) AS total_crimes,
        count(*) FILTER (is_arrest) AS total_arrests
    FROM {incidents} GROUP BY ALL
)
SELECT *, (20000 * total_arrests + total_crimes) // (2 * total_crimes) / 100 AS arrests_rate_pct,
    (
        SELECT count(*) + 1 FROM districts AS other
        WHERE other.crime_year IS NOT DISTINCT FROM d.crime_year
            AND other.total_crimes > d.total_crimes
    )::INT AS rank
FROM districts AS d
