SELECT key_column, key_value, count(*) AS n_rows, count(DISTINCT whole_row) AS n_variants,
    min(updated_on) AS first_update, max(updated_on) AS last_update
FROM (
    SELECT unnest(['id', 'case_number']) AS key_column, unnest([id, case_number]) AS key_value,
        r AS whole_row, updated_on
    FROM incident_raw AS r
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
