WITH versions AS (
    SELECT * FROM (
        SELECT *, true AS is_stored FROM incident_raw
        UNION ALL BY NAME SELECT *, false AS is_stored FROM {typed_changes}
    )
    WHERE case_number IS NOT NULL AND updated_on IS NOT NULL
    QUALIFY row_number() OVER (
        -- DuckDB puts nulls last in either direction.
        PARTITION BY case_number, updated_on
        ORDER BY is_stored DESC, id DESC, date DESC, primary_type DESC, arrest DESC
    ) = 1
)
SELECT case_number, (row_number() OVER in_case)::INT AS version_no, updated_on AS valid_from,
    lead(updated_on) OVER in_case AS valid_to, valid_to IS NULL AS is_current,
    id, date, primary_type, arrest
FROM versions WINDOW in_case AS (PARTITION BY case_number ORDER BY updated_on)
