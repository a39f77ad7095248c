SELECT *, 'raw' AS origin FROM incident_raw
UNION ALL
SELECT *, 'archive' FROM {converted_archive} ANTI JOIN incident_raw USING (case_number)
WHERE case_number IS NOT NULL
