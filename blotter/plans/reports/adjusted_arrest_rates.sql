WITH rated AS (
    SELECT *, avg(is_arrest::INT) OVER (PARTITION BY crime_year, crime_type, is_domestic) AS rate
    FROM {incidents} WHERE police_district IS NOT NULL AND crime_year IS NOT NULL
)
SELECT police_district, crime_year, count(*) AS total_crimes,
    count(*) FILTER (is_arrest) AS total_arrests, fsum(rate) AS expected_arrests,
    total_arrests / nullif(expected_arrests, 0) AS arrest_ratio,
    round((total_arrests - expected_arrests) / nullif(sqrt(fsum(rate * (1 - rate))), 0), 4) + 0
        AS z_score,
    ((total_arrests * 20000 + total_crimes) // (2 * total_crimes)) / 100 AS arrests_rate_pct
FROM rated GROUP BY police_district, crime_year
