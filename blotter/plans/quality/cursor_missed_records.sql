SELECT change_id, c.case_number, c.updated_on, min(r.updated_on) AS stored_updated_on,
    if(count(r.case_number) = 0, 'never_loaded', 'stale_in_table') AS reason
FROM {typed_changes} AS c LEFT JOIN incident_raw AS r ON r.case_number = c.case_number
WHERE c.case_number IS NOT NULL AND coalesce(c.updated_on, '-infinity') < {raw_cursor}
GROUP BY change_id, c.case_number, c.updated_on
HAVING count(r.case_number) = 0 OR bool_or(r.updated_on < c.updated_on)
