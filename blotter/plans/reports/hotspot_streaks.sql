WITH marked AS (
    SELECT *, lag(crime_year) OVER w IS DISTINCT FROM crime_year::BIGINT - 1 AS is_first
    FROM {mart_hotspots} WHERE crime_year IS NOT NULL
    WINDOW w AS (PARTITION BY community_area, crime_type ORDER BY crime_year)
)
SELECT community_area, crime_type, first_year, max(crime_year) AS last_year,
    count(*)::INT AS n_years, min(hotspot_rank) AS best_rank,
    sum(total_crimes)::BIGINT AS total_crimes
FROM (
    SELECT *, max(crime_year) FILTER (is_first)
        OVER (PARTITION BY community_area, crime_type ORDER BY crime_year) AS first_year
    FROM marked
)
GROUP BY ALL
