-- Merging `batch`, which has an `arrival`, into the raw table. The `fate` of a row is 'kept',
-- 'removed' for an overwritten row as it was, or 'added'.
WITH winners AS (
    SELECT * EXCLUDE (arrival) FROM batch
    QUALIFY row_number() OVER (
        PARTITION BY case_number
        ORDER BY updated_on DESC NULLS LAST, id DESC NULLS LAST, arrival DESC
    ) = 1
)
SELECT r.*, if(w.case_number IS NULL, 'kept', 'removed') AS fate
FROM incident_raw AS r
LEFT JOIN winners AS w ON w.case_number = r.case_number AND w.updated_on > r.updated_on
UNION ALL
SELECT w.*, 'added'
FROM incident_raw AS r
JOIN winners AS w ON w.case_number = r.case_number AND w.updated_on > r.updated_on
UNION ALL
SELECT * EXCLUDE (arrival), 'added' FROM batch ANTI JOIN incident_raw USING (case_number)
