WITH open_cases AS (
    SELECT case_number, max(updated_on) AS stored_updated_on, min(date) AS first_date
    FROM incident_raw GROUP BY case_number HAVING bool_or(arrest) IS NOT TRUE
)
SELECT case_number, stored_updated_on, min(updated_on) AS reported_at,
    (reported_at::DATE - first_date::DATE)::INT AS days_to_report
FROM open_cases JOIN {typed_changes} USING (case_number)
WHERE arrest AND updated_on > stored_updated_on GROUP BY case_number, stored_updated_on, first_date
