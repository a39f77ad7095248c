WITH counts AS (
    SELECT police_district, crime_type, as_of,
        count(*) FILTER (year(date) = year(as_of)) AS ytd_crimes,
        count(*) FILTER (
            year(date) = year(as_of) - 1 AND strftime(date, '%m%d') <= strftime(as_of, '%m%d')
        ) AS prior_ytd_crimes
    FROM (SELECT *, max(crime_date) OVER () AS as_of FROM {incidents}) GROUP BY ALL
)
SELECT *, sign(ytd_crimes - prior_ytd_crimes) * (
    (20000 * abs(ytd_crimes - prior_ytd_crimes) + prior_ytd_crimes)
    // (2 * nullif(prior_ytd_crimes, 0))
) / 100 AS change_pct
FROM counts WHERE ytd_crimes + prior_ytd_crimes > 0
