SELECT field, count(DISTINCT (reply_id, record_no)) AS n_present,
    contains(lower(field), 'computed_region') AS is_computed
FROM {page_fields} GROUP BY field
