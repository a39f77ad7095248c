WITH days AS (
    SELECT batch_date AS as_of, lag(batch_date) OVER (ORDER BY batch_date) AS previous
    FROM feed_changes GROUP BY batch_date
), totals AS (
    SELECT as_of, previous, date_trunc('month', date)::DATE AS month_start,
        count(*) AS total_cases, count(*) FILTER (arrest) AS total_arrests
    FROM days JOIN {case_version_history}
        ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
    WHERE date IS NOT NULL GROUP BY ALL
)
SELECT t.* EXCLUDE (previous),
    if(t.previous IS NULL, NULL, t.total_cases - coalesce(p.total_cases, 0)) AS case_change
FROM totals AS t LEFT JOIN totals AS p ON p.as_of = t.previous AND p.month_start = t.month_start
