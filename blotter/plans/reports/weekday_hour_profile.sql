SELECT *, (20000 * total_crimes + sum(total_crimes) OVER w) // (2 * sum(total_crimes) OVER w) / 100
    AS share_pct
FROM (
    SELECT crime_type, dayofweek(date)::INT AS crime_day_of_week, hour(date)::INT AS crime_hour,
        count(*) AS total_crimes, count(*) FILTER (is_arrest) AS total_arrests
    FROM {incidents} WHERE date IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY crime_type)
