WITH weeks AS (
    SELECT police_district, date_trunc('week', date)::DATE AS week_start, count(*) AS n
    FROM {incidents} WHERE date IS NOT NULL AND district IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT w.*,
        coalesce(sum(b.n) FILTER (b.week_start >= w.week_start - 364), 0) AS total,
        coalesce(sum(b.n * b.n) FILTER (b.week_start >= w.week_start - 364), 0) AS squares
    FROM weeks AS w
    JOIN weeks AS b ON b.police_district = w.police_district AND b.week_start < w.week_start
    GROUP BY ALL HAVING min(b.week_start) <= w.week_start - 364
)
SELECT police_district, week_start, n AS total_crimes, total / 52 AS baseline_mean,
    sqrt(52 * squares - total * total) / 52 AS baseline_sd
FROM judged
WHERE n >= 3 AND 52 * n > total
    AND (52 * n - total) * (52 * n - total) > 9 * (52 * squares - total * total)
