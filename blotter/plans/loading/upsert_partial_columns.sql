WITH batch AS {normalize_feed}, winners AS (
    SELECT * FROM batch
    QUALIFY row_number() OVER (
        PARTITION BY case_number ORDER BY updated_on DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT r.* REPLACE (
    if(w.change_id IS NULL, r.updated_on, w.updated_on) AS updated_on,
    if(w.change_id IS NULL, r.arrest, w.arrest) AS arrest,
    if(w.change_id IS NULL, r.domestic, w.domestic) AS domestic
)
FROM incident_raw AS r
LEFT JOIN winners AS w ON w.case_number = r.case_number AND w.updated_on > r.updated_on
UNION ALL BY NAME
SELECT case_number, updated_on, arrest, domestic
FROM batch ANTI JOIN incident_raw USING (case_number)
