WITH counts AS (
    SELECT crime_type, date_trunc('month', date) AS month, count(*) AS crimes,
        count(*) FILTER (is_arrest) AS arrests
    FROM {incidents} WHERE date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT crime_type, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM counts GROUP BY crime_type
)
SELECT m.crime_type, m.month::DATE AS month_start,
    coalesce(sum(crimes) FILTER (c.month = m.month), 0)::BIGINT AS total_crimes,
    coalesce(sum(arrests) FILTER (c.month = m.month), 0)::BIGINT AS total_arrests,
    coalesce(sum(crimes), 0)::BIGINT AS crimes_12m, coalesce(sum(arrests), 0)::BIGINT AS arrests_12m,
    (20000 * sum(arrests) + sum(crimes)) // (2 * sum(crimes)) / 100 AS arrest_rate_12m_pct
FROM calendar AS m LEFT JOIN counts AS c ON c.crime_type IS NOT DISTINCT FROM m.crime_type
    AND c.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.crime_type, m.month
