SELECT change_id, case_number, faulty_fields = '' AS is_accepted, faulty_fields
FROM (
    SELECT *, concat_ws(
        ',',
        if(id IS NULL, 'id', NULL),
        if(case_number IS NULL, 'case_number', NULL),
        if(date IS NULL, 'date', NULL),
        if(primary_type IS NULL, 'primary_type', NULL),
        if(year SIMILAR TO '[0-9]{4}', NULL, 'year'),
        if(updated_on IS NULL, 'updated_on', NULL)
    ) AS faulty_fields
    FROM {typed_changes}
)
