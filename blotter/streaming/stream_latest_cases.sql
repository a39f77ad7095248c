SELECT *, count(*) OVER (PARTITION BY case_number) AS n_records
FROM {normalize_feed} WHERE case_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY case_number ORDER BY updated_on DESC NULLS LAST, id DESC NULLS LAST, change_id DESC
) = 1
