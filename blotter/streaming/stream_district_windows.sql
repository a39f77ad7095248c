SELECT district AS police_district, window_start, window_start + 7 AS window_end,
    count(DISTINCT case_number) AS n_cases
FROM (SELECT *, date::DATE - unnest(range(7))::INT AS window_start FROM {typed_changes})
WHERE case_number IS NOT NULL AND district IS NOT NULL AND date IS NOT NULL GROUP BY ALL
