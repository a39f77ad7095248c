SELECT row_number() OVER by_case - 1 AS row_offset,
    (row_number() OVER by_case - 1) // 20000 AS page_no, case_number, id
FROM incident_raw WINDOW by_case AS (ORDER BY case_number NULLS LAST, id NULLS LAST)
