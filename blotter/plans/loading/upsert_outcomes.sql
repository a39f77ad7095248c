WITH records AS (
    SELECT change_id, case_number,
        (SELECT count(*) FROM incident_raw AS r WHERE r.case_number = b.case_number) AS stored_rows,
        (
            SELECT count(*) FROM incident_raw AS r
            WHERE r.case_number = b.case_number AND r.updated_on < b.updated_on
        ) AS older_rows,
        row_number() OVER (
            PARTITION BY case_number
            ORDER BY updated_on DESC NULLS LAST, id DESC NULLS LAST, change_id DESC
        ) = 1 AS is_winner
    FROM {normalize_feed} AS b
)
SELECT change_id, case_number,
    CASE
        WHEN case_number IS NULL THEN 'insert_null_key'
        WHEN stored_rows = 0 THEN 'insert'
        WHEN older_rows = 0 THEN 'ignored'
        WHEN is_winner THEN 'update'
        ELSE 'superseded'
    END AS outcome,
    stored_rows, if(is_winner, older_rows, 0) AS rows_overwritten
FROM records
