WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY block ORDER BY date) + INTERVAL 48 HOURS AS is_first
    FROM {typed_changes} WHERE case_number IS NOT NULL AND block IS NOT NULL AND date IS NOT NULL
)
SELECT block, min(date) AS first_at, max(date) AS last_at, count(DISTINCT case_number) AS n_cases
FROM (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY block ORDER BY date) AS episode
    FROM marked
)
GROUP BY block, episode HAVING n_cases >= 2
