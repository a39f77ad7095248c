-- One row per top-level key of every object, with its value and that value's JSON type.
SELECT reply_id, record_no, fetched_at,
    generate_subscripts(json_keys(object), 1) AS key_no,
    unnest(json_keys(object)) AS field,
    unnest(json_extract_string(object, '$.*')) AS value,
    unnest(json_type(object, '$.*')) AS value_type
FROM {page_objects}
