WITH history AS {case_version_history}, pairs AS (
    SELECT a.primary_type AS first_type, z.primary_type AS current_type, count(*) AS n_cases,
        count(*) FILTER (z.arrest AND a.arrest IS NOT TRUE) AS n_gained_arrest
    FROM history AS a JOIN history AS z USING (case_number)
    WHERE a.version_no = 1 AND z.is_current AND z.version_no > 1 GROUP BY ALL
)
SELECT *, (20000 * n_cases + sum(n_cases) OVER w) // (2 * sum(n_cases) OVER w) / 100 AS share_pct
FROM pairs WINDOW w AS (PARTITION BY first_type)
